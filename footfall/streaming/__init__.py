"""Structured Streaming jobs: attribution, per-chain statistics, click counts, dedup and ingest."""

"""Column expressions: parsers for feed text, time buckets and exact rounded means."""

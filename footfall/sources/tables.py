"""Readers for the input tables stored as Parquet under one folder.

Each reader applies the table's fixed schema with a projection, so Spark still
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return schemas.conform(spark.read.parquet(table_path(tables_dir, name)), schema)


def read_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad click log: userId, campaignId, clickTs (epoch seconds)."""
    return read_table(spark, tables_dir, "ad_clicks", schemas.CLICK)


def read_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store visit log: userId, storeId, visitTs (epoch seconds)."""
    return read_table(spark, tables_dir, "store_visits", schemas.VISIT)


def read_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign dimension: campaignId, campaignName, chainName."""
    return read_table(spark, tables_dir, "campaign_ref", schemas.CAMPAIGN_REF)


def read_click_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad clicks with the time each was received."""
    return read_table(spark, tables_dir, "click_feed", schemas.CLICK_FEED)


def read_visit_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store visits with the time each was received."""
    return read_table(spark, tables_dir, "visit_feed", schemas.VISIT_FEED)


def read_store_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain or chains of each store: storeId, chainName."""
    return read_table(spark, tables_dir, "store_chain", schemas.STORE_CHAIN)


def read_campaign_perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign performance feed under its 16-column schema."""
    return read_table(spark, tables_dir, "campaign_perf", schemas.CAMPAIGN_RAW)


def read_attribution_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_clicks(spark, tables_dir),
        read_visits(spark, tables_dir),
        read_campaigns(spark, tables_dir),
    )

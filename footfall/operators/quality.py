"""Data-quality checks on the click log, the visit log and the campaign dimension.

These explain rows that attribution drops silently (null users, unknown or
differently spelled campaigns), rows that multiply its output (repeated rows,
repeated dimension keys) and skewed keys that slow its shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def chain_key(names: pd.Series) -> pd.Series:
    """Comparison key of a chain name: Unicode NFC, surrounding white space trimmed, lower case."""
    return names.str.normalize("NFC").str.strip().str.lower()


def key_skew_profile(df: DataFrame, key: str) -> DataFrame:
    """Row count and share of all rows for each value of ``key`` (null is one group).

    The total is a scalar subquery: Spark computes it once and inlines it,
    with no join.
    """
    total = df.agg(F.count(F.lit(1)))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.withColumn("row_share", F.col("row_count") / total.scalar())


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count, distinct_rows (nulls equal) and repeated_rows."""
    whole_row = F.struct(*df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows"))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def known_campaign_ids(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaignId").distinct()


def unknown_campaign_clicks(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Click rows per campaignId that is null or absent from the dimension.

    Clicks are counted per campaign first, so the anti join only sees one row
    per distinct campaign value.
    """
    per_campaign = clicks.groupBy("campaignId").agg(F.count(F.lit(1)).alias("click_rows"))
    return per_campaign.join(known_campaign_ids(campaigns), "campaignId", "left_anti")


def campaign_ref_duplicates(campaigns: DataFrame) -> DataFrame:
    """Campaign ids with two or more dimension rows: rows, distinct chains, distinct full rows."""
    per_id = campaigns.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("chainName").alias("distinct_chains"),
        F.count_distinct(F.struct(*campaigns.columns)).alias("distinct_rows"),
    )
    return per_id.where(F.col("row_count") >= 2)


def chain_name_variants(campaigns: DataFrame) -> DataFrame:
    """Chain keys spelled in two or more raw ways, with spelling and row counts."""
    keyed = campaigns.where(F.col("chainName").isNotNull()).withColumn("chain_key", chain_key("chainName"))
    per_key = keyed.groupBy("chain_key").agg(
        F.count_distinct("chainName").alias("spellings"), F.count(F.lit(1)).alias("rows")
    )
    return per_key.where(F.col("spellings") >= 2)


@dataclass
class Validated:
    """Rows an operator can use, and the others with a reason."""

    usable: DataFrame
    quarantine: DataFrame


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def validate_clicks(clicks: DataFrame, campaigns: DataFrame) -> Validated:
    """Usable clicks have a non-empty user and a campaign present in the dimension.

    Reasons, first match wins: ``null_user``, ``unknown_campaign``.
    """
    known = known_campaign_ids(campaigns).withColumn("__known", F.lit(True))
    flagged = clicks.join(known, "campaignId", "left").withColumn(
        "reason",
        F.when(_blank("userId"), F.lit("null_user")).when(F.col("__known").isNull(), F.lit("unknown_campaign")),
    )
    cols = clicks.columns
    return Validated(
        usable=flagged.where(F.col("reason").isNull()).select(*cols),
        quarantine=flagged.where(F.col("reason").isNotNull()).select(*cols, "reason"),
    )


def validate_visits(visits: DataFrame) -> Validated:
    """Usable visits have a non-empty user and store; others get ``null_user`` or ``null_store``."""
    reason = F.when(_blank("userId"), F.lit("null_user")).when(_blank("storeId"), F.lit("null_store"))
    flagged = visits.withColumn("reason", reason)
    return Validated(
        usable=flagged.where(F.col("reason").isNull()).select(*visits.columns),
        quarantine=flagged.where(F.col("reason").isNotNull()),
    )

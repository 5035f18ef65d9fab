"""Deterministic generated click, visit and campaign tables for load tests.

Rows are pure functions of a row number from ``spark.range``, so any size is
generated in parallel with no driver-side data, and the same size always gives
the same tables. The shape is deliberately hard for attribution: one campaign
takes most clicks, and visits mix normal, late and clock-skewed delays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Generator constants: base epoch second, user and store key spaces, the share
# of clicks on the national campaign, and the visit delay mix (in percent).
BASE_TS = 1_700_000_000
USERS = 100_000
STORES = 500
NATIONAL_PERCENT = 85
NORMAL_PERCENT = 80
LATE_PERCENT = 15
NORMAL_MAX_DELAY = 259_200
LATE_SPREAD = 604_800
SKEW_SPREAD = 7_200
DAY_SECONDS = 86_400
LOCAL_CAMPAIGNS = 9

# Display names of the campaign dimension.
NATIONAL_CAMPAIGN = ("camp_A", "Grande campagne nationale", "Enseigne nationale")
LOCAL_CAMPAIGN_NAME = "Campagne locale "
LOCAL_CHAIN_NAME = "Enseigne indépendante "


def _user(i):
    return F.concat(F.lit("user_"), (i % USERS).cast("string"))


def generate_clicks(spark: SparkSession, num_rows: int = 2_000_000) -> DataFrame:
    """Clicks: most on the national campaign, the rest spread over nine local ones."""
    i = F.col("id")
    local = F.concat(F.lit("camp_"), (i % LOCAL_CAMPAIGNS + 1).cast("string"))
    campaign = F.when(i % 100 < NATIONAL_PERCENT, F.lit(NATIONAL_CAMPAIGN[0])).otherwise(local)
    return spark.range(num_rows).select(
        _user(i).alias("userId"),
        campaign.alias("campaignId"),
        (F.lit(BASE_TS) + i % DAY_SECONDS).alias("clickTs"),
    )


def generate_store_visits(spark: SparkSession, num_rows: int = 800_000) -> DataFrame:
    """Visits: normal delays (0 to 72 hours), late ones (beyond 72 hours) and skewed ones (before the click)."""
    i = F.col("id")
    mix = i % 100
    offset = (
        F.when(mix < NORMAL_PERCENT, i % NORMAL_MAX_DELAY)
        .when(mix < NORMAL_PERCENT + LATE_PERCENT, F.lit(NORMAL_MAX_DELAY) + i % LATE_SPREAD)
        .otherwise(-(i % SKEW_SPREAD + 1))
    )
    return spark.range(num_rows).select(
        _user(i).alias("userId"),
        F.concat(F.lit("store_"), (i % STORES).cast("string")).alias("storeId"),
        (F.lit(BASE_TS) + i % DAY_SECONDS + offset).alias("visitTs"),
    )


def generate_campaign_ref(spark: SparkSession) -> DataFrame:
    """The dimension: nine local campaigns and the national one."""
    k = F.col("id")
    is_local = k < LOCAL_CAMPAIGNS
    number = (k + 1).cast("string")
    return spark.range(LOCAL_CAMPAIGNS + 1).select(
        F.when(is_local, F.concat(F.lit("camp_"), number)).otherwise(F.lit(NATIONAL_CAMPAIGN[0])).alias("campaignId"),
        F.when(is_local, F.concat(F.lit(LOCAL_CAMPAIGN_NAME), number))
        .otherwise(F.lit(NATIONAL_CAMPAIGN[1]))
        .alias("campaignName"),
        F.when(is_local, F.concat(F.lit(LOCAL_CHAIN_NAME), number))
        .otherwise(F.lit(NATIONAL_CAMPAIGN[2]))
        .alias("chainName"),
    )

"""How many people ads reach: stored daily summaries for any period, and a plan of campaigns that add most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import utc_date
from footfall.session import checkpointed

# 2**14 registers: a standard error of 0.8 % for merged sketches.
SKETCH_BITS = 14


def daily_reach(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One sketch of the clicking users per chain and UTC day."""
    chains = campaigns.select("campaignId", "chainName").distinct()
    known = clicks.where(F.col("userId").isNotNull()).join(chains, "campaignId")
    return known.groupBy("chainName", utc_date("clickTs").alias("click_date")).agg(F.hll_sketch_agg("userId", SKETCH_BITS).alias("users"))


def reach_of_periods(daily: DataFrame) -> DataFrame:
    """Distinct users of every period between two days of a chain, from its daily sketches.

    For each first day the sketches are merged day by day, so every period costs one merge.
    """
    first = daily.select(F.col("chainName").alias("chain"), F.col("click_date").alias("from_date"))
    later = F.col("chainName").eqNullSafe(F.col("chain")) & (F.col("from_date") <= F.col("click_date"))
    growing = Window.partitionBy("chainName", "from_date").orderBy("click_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("users").over(growing))
    return daily.join(first, later).select("chainName", "from_date", F.col("click_date").alias("to_date"), merged.cast("double").alias("approx_users"))


def reach_plan(clicks: DataFrame, campaigns: DataFrame, steps: int = 10) -> DataFrame:
    """The campaigns that reach most people together, each chosen for the users it adds to those before it.

    Users reached by the same set of campaigns are counted as one row first. A
    step then sums the rows that no chosen campaign is in, so the clicks are read
    and shuffled once, whatever the number of steps.
    """
    known = campaigns.select("campaignId").distinct()
    reached = clicks.where(F.col("userId").isNotNull()).join(known, "campaignId", "left_semi")
    per_user = reached.groupBy("userId").agg(F.array_sort(F.collect_set("campaignId")).alias("campaigns"))
    groups = checkpointed(per_user.groupBy("campaigns").agg(F.count(F.lit(1)).alias("users")))
    total = groups.agg(F.sum("users")).first()[0]
    chosen: list[tuple] = []
    for step in range(1, steps + 1):
        left = groups.where(~F.arrays_overlap("campaigns", F.array(*[F.lit(c[1]) for c in chosen]).cast("array<string>")))
        adds = left.select(F.explode("campaigns").alias("campaignId"), "users").groupBy("campaignId").agg(F.sum("users").alias("new_users"))
        best = adds.orderBy(F.desc("new_users"), "campaignId").first()
        if best is None:
            break
        so_far = best["new_users"] + (chosen[-1][3] if chosen else 0)
        chosen.append((step, best["campaignId"], best["new_users"], so_far, so_far / total))
    return clicks.sparkSession.createDataFrame(chosen, "step int, campaignId string, new_users bigint, reached_users bigint, reached_share double")

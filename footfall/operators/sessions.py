"""Click sessions: runs of one user's clicks with gaps of at most 30 minutes.

Clicks of one user that fall into the same slot of the clock, as wide as the
allowed gap, always belong to one session. So clicks are first dealt out by user
and slot and summed there per campaign; what is then put in order per user is one
small row per slot and campaign, however many clicks there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import floor_div

DEFAULT_GAP_SECONDS = 1800


def click_sessions(clicks: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per session: userId, session_start, session_end, clicks, campaigns."""
    runs = (
        clicks.where(F.col("userId").isNotNull())
        .withColumn("slot", floor_div("clickTs", gap_seconds + 1))
        # Few clicks share a slot: summing before this shuffle would only fill the memory of the reading tasks.
        .repartition("userId", "slot")
        .groupBy("userId", "slot", "campaignId")
        .agg(F.min("clickTs").alias("start"), F.max("clickTs").alias("end"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("userId").orderBy("start")
    last_end = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = last_end.isNull() | (F.col("start") - last_end > gap_seconds)
    runs = runs.withColumn("opens_at", F.when(opens, F.col("start")))
    session_start = F.max("opens_at").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        runs.withColumn("session_start", session_start)
        .groupBy("userId", "session_start")
        .agg(
            F.max("end").alias("session_end"),
            F.sum("n").alias("clicks"),
            F.count_distinct("campaignId").alias("campaigns"),
        )
    )

"""The nightly chain report: published each night as known then, with earlier days restated that late rows have changed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.columns import SECONDS_PER_DAY, floor_div
from footfall.operators import attribution as attr
from footfall.operators.joins import interval_join
from footfall.session import dataset_dir
from footfall.sources.runs import add_run, read_runs
from footfall.sources.tables import read_campaigns, read_click_feed, read_visit_feed

NIGHTLY = (
    StructType()
    .add("run_date", "date")
    .add("chainName", "string")
    .add("visit_date", "date")
    .add("new_pairs", "long")
    .add("attributed_pairs", "long")
    .add("unique_users", "long")
)

NIGHTLY_CHAIN_REPORT_SQL = """
WITH p AS (SELECT r.chainName, c.userId, v.visitTs // 86400 AS visit_day, greatest(c.receivedTs, v.receivedTs) // 86400 AS known
           FROM click_feed c JOIN visit_feed v ON c.userId = v.userId JOIN campaign_ref r ON r.campaignId = c.campaignId
           WHERE v.visitTs - c.clickTs BETWEEN 0 AND 259200),
n AS (SELECT known, chainName, visit_day, count(*) AS new_pairs FROM p GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(n.known AS INTEGER) AS run_date, n.chainName, DATE '1970-01-01' + CAST(n.visit_day AS INTEGER) AS visit_date,
       any_value(new_pairs) AS new_pairs, count(*) AS attributed_pairs, count(DISTINCT p.userId) AS unique_users
FROM n JOIN p ON p.chainName IS NOT DISTINCT FROM n.chainName AND p.visit_day = n.visit_day AND p.known <= n.known
GROUP BY n.known, n.chainName, n.visit_day
"""


def known_pairs(clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, until: int, days: list[int]) -> DataFrame:
    """Attributed pairs per chain, visit day and user, counted by the night from which they are known.

    Nights and days are day numbers since 1970. Rows received after the night
    ``until`` and visits of other days than ``days`` are not read.
    """
    window = attr.window_seconds(attr.DEFAULT_WINDOW_HOURS)
    low, high = min(days) * SECONDS_PER_DAY, (max(days) + 1) * SECONDS_PER_DAY
    received = F.col("receivedTs") < (until + 1) * SECONDS_PER_DAY
    # Plain bounds on time reach the Parquet scan.
    seen = visits.where(received & (F.col("visitTs") >= low) & (F.col("visitTs") < high) & floor_div("visitTs", SECONDS_PER_DAY).isin(days))
    led = clicks.where(received & (F.col("clickTs") >= low - window) & (F.col("clickTs") < high))
    pairs = interval_join(
        led.select("userId", "campaignId", "clickTs", F.col("receivedTs").alias("clickReceived")),
        seen.select("userId", "visitTs", F.col("receivedTs").alias("visitReceived")),
        key="userId",
        left_time="clickTs",
        right_time="visitTs",
        lower=0,
        upper=window,
    ).join(campaigns.select("campaignId", "chainName"), "campaignId")
    known = floor_div(F.greatest("clickReceived", "visitReceived"), SECONDS_PER_DAY)
    day = floor_div("visitTs", SECONDS_PER_DAY)
    return pairs.groupBy("chainName", day.alias("day"), "userId", known.alias("known")).agg(F.count(F.lit(1)).alias("pairs"))


def night_report(pairs: DataFrame, night: int, days: list[int]) -> DataFrame:
    """Chains and visit dates with pairs that became known on a night, counted over all ``known_pairs`` by its end.

    ``days`` are the visit days that rows received that day can change.
    """
    counts = pairs.where((F.col("known") <= night) & F.col("day").isin(days)).groupBy("chainName", "day").agg(
        F.sum(F.when(F.col("known") == night, F.col("pairs")).otherwise(0)).alias("new_pairs"),
        F.sum("pairs").alias("attributed_pairs"),
        F.count_distinct("userId").alias("unique_users"),
    )
    visit_date = F.date_from_unix_date(F.col("day").cast("int")).alias("visit_date")
    changed = counts.where("new_pairs > 0").select("chainName", visit_date, "new_pairs", "attributed_pairs", "unique_users")
    return changed.withColumn("run_date", F.date_from_unix_date(F.lit(night)))


def run_nights(clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, table_path: str, until: datetime.date | None = None) -> DataFrame:
    """Run every night that the report table lacks, up to ``until`` or the last one with received rows; return the table.

    Each night adds its own partition, which no later night touches. Running a night
    again writes the same rows in its place.
    """
    spark = clicks.sparkSession
    window_days = attr.window_seconds(attr.DEFAULT_WINDOW_HOURS) // SECONDS_PER_DAY
    day = lambda c: floor_div(c, SECONDS_PER_DAY)
    reach = F.explode(F.sequence(day("clickTs"), day("clickTs") + window_days))
    touched = clicks.select(day("receivedTs").alias("night"), reach.alias("day")).union(visits.select(day("receivedTs"), day("visitTs")))
    # A few days for each night.
    nights = {r["night"]: sorted(r["days"]) for r in touched.groupBy("night").agg(F.collect_set("day").alias("days")).collect()}
    done = read_runs(spark, table_path, NIGHTLY, "run_date").agg(F.max("run_date")).first()[0]
    epoch = datetime.date(1970, 1, 1)
    date = lambda night: epoch + datetime.timedelta(days=night)
    missing = [n for n in sorted(nights) if (done is None or date(n) > done) and (until is None or date(n) <= until)]
    if missing:
        # Nights that are made up for together share one join; each still counts only what was known by its end.
        pairs = known_pairs(clicks, visits, campaigns, missing[-1], sorted({day for n in missing for day in nights[n]}))
        # Each night reads all parts, so there are no more of them than tasks that run at once.
        pairs = pairs.coalesce(spark.sparkContext.defaultParallelism).persist()
        try:
            for night in missing:
                add_run(night_report(pairs, night, nights[night]), table_path, "run_date")
        finally:
            pairs.unpersist()
    return read_runs(spark, table_path, NIGHTLY, "run_date")


def nightly_chain_report(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every night's report on the attributed visits of each chain, as known that night."""
    path = table_path or dataset_dir(spark, tables_dir, "nightly_chain_report")
    return run_nights(read_click_feed(spark, tables_dir), read_visit_feed(spark, tables_dir), read_campaigns(spark, tables_dir), path)

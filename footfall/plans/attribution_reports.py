"""Reports over attributed visits and over raw click/visit pairs.

Each ``*_report``-style function takes DataFrames; each function named after a
report takes ``(spark, tables_dir)``, reads the input tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test suite compares both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import SECONDS_PER_HOUR, rounded_mean_hours, utc_date, week_start
from footfall.operators import attribution as attr
from footfall.operators import pair_counts
from footfall.operators.topk import top_k, top_k_per_group
from footfall.retry import run_with_retry
from footfall.sources.tables import read_attribution_inputs, read_clicks, read_visits

WINDOW_SWEEP_HOURS = (24, 48, 72, 168)


def _delay_seconds():
    return F.col("visitTs") - F.col("clickTs")


# --------------------------------------------------------------------------
# DataFrame-level building blocks
# --------------------------------------------------------------------------


def chain_stats(attributed: DataFrame) -> DataFrame:
    """Per chain: pairs, exact distinct users and pair-weighted mean delay (hours, 2 decimals).

    Largest chain first, ties by chain name. Chains are compared as exact
    strings and a null chain is its own group.
    """
    stats = attributed.groupBy("chainName").agg(
        F.count(F.lit(1)).alias("total_attributed_visits"),
        F.count_distinct("userId").alias("unique_users"),
        F.sum(_delay_seconds()).alias("delay_seconds"),
    )
    return stats.select(
        "chainName",
        "total_attributed_visits",
        "unique_users",
        rounded_mean_hours("delay_seconds", "total_attributed_visits").alias("avg_delay_hours"),
    ).orderBy(F.desc("total_attributed_visits"), F.asc("chainName"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by every column, ascending, nulls first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in df.columns]).limit(n)


@dataclass
class AttributionReport:
    """Outputs of one attribution run: the number of attributed rows, the first few, and the chain statistics."""

    attributed_rows: int
    preview_rows: list[Row]
    chain_stats: DataFrame


def run_attribution_report(
    clicks: DataFrame,
    visits: DataFrame,
    campaigns: DataFrame,
    max_hours: float = attr.DEFAULT_WINDOW_HOURS,
    *,
    preview_size: int = 10,
) -> AttributionReport:
    """Compute attributed visits once; print and return their count, a preview and the chain statistics.

    The attributed rows are persisted while the three outputs are computed (a
    lost block is recomputed from its lineage) and released before returning;
    the statistics, one row per chain, stay in the checkpoint folder.
    """
    attributed = attr.attribute(clicks, visits, campaigns, max_hours).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = attributed.count()
        first = preview(attributed, preview_size).collect()
        stats = chain_stats(attributed).checkpoint()
    finally:
        attributed.unpersist()
    print(f"attributed visits within {max_hours:g} hours: {rows}")
    for row in first:
        print(row)
    stats.show(truncate=False)
    return AttributionReport(rows, first, stats)


def window_sweep_stats(
    clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, windows_hours=WINDOW_SWEEP_HOURS
) -> DataFrame:
    """Chain statistics for several windows from one join at the widest window.

    Each pair is tagged with every window that contains it, so the sweep costs
    one interval join and one aggregation instead of one of each per window.
    """
    widest = max(windows_hours)
    attributed = attr.attribute(clicks, visits, campaigns, widest)
    tags = F.array(*[F.lit(int(w)) for w in sorted(windows_hours)])
    tagged = attributed.withColumn(
        "window_hours",
        F.explode(F.filter(tags, lambda w: _delay_seconds() <= w.cast("long") * F.lit(SECONDS_PER_HOUR))),
    )
    stats = tagged.groupBy("window_hours", "chainName").agg(
        F.count(F.lit(1)).alias("total_attributed_visits"),
        F.count_distinct("userId").alias("unique_users"),
        F.sum(_delay_seconds()).alias("delay_seconds"),
    )
    return stats.select(
        F.col("window_hours").cast("int").alias("window_hours"),
        "chainName",
        "total_attributed_visits",
        "unique_users",
        rounded_mean_hours("delay_seconds", "total_attributed_visits").alias("avg_delay_hours"),
    )


# --------------------------------------------------------------------------
# Reports over the input tables
# --------------------------------------------------------------------------


def _attributed(spark: SparkSession, tables_dir: str, max_hours: float = attr.DEFAULT_WINDOW_HOURS) -> DataFrame:
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir)
    return attr.attribute(clicks, visits, campaigns, max_hours)


STORE_VISIT_ATTRIBUTION_SQL = """
SELECT c.userId, c.campaignId, r.campaignName, r.chainName, v.storeId, c.clickTs, v.visitTs,
       (v.visitTs - c.clickTs) / 3600 AS delayHours
FROM ad_clicks c
JOIN store_visits v ON c.userId = v.userId
JOIN campaign_ref r ON r.campaignId = c.campaignId
WHERE v.visitTs - c.clickTs BETWEEN 0 AND 259200
"""


def store_visit_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click/visit pair of one user within 72 hours, with campaign and chain."""
    return _attributed(spark, tables_dir)


ATTRIBUTION_WINDOW_CUSTOM_SQL = STORE_VISIT_ATTRIBUTION_SQL.replace("259200", "86400")


def attribution_window_custom(spark: SparkSession, tables_dir: str, max_hours: float = 24.0) -> DataFrame:
    """Attributed visits under a caller-given window (24 hours by default)."""
    return _attributed(spark, tables_dir, max_hours)


CHAIN_STATS_SQL_TEMPLATE = """
SELECT chainName,
       count(*) AS total_attributed_visits,
       count(DISTINCT userId) AS unique_users,
       CAST((sum(visitTs - clickTs) + 18 * count(*)) // (36 * count(*)) AS BIGINT) / 100.0 AS avg_delay_hours
FROM ({attributed}) a
GROUP BY chainName
ORDER BY total_attributed_visits DESC, chainName
"""

CHAIN_ATTRIBUTION_REPORT_SQL = CHAIN_STATS_SQL_TEMPLATE.format(attributed=STORE_VISIT_ATTRIBUTION_SQL)


def chain_attribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribution job: attributed visits computed once, counted, previewed and summarised per chain."""
    inputs = read_attribution_inputs(spark, tables_dir)
    return run_with_retry(lambda: run_attribution_report(*inputs)).chain_stats


CLICK_VISIT_PAIRS_SQL = """
SELECT c.userId, c.campaignId, v.storeId, c.clickTs, v.visitTs, (v.visitTs - c.clickTs) / 3600 AS delayHours
FROM ad_clicks c JOIN store_visits v ON c.userId = v.userId
"""


def click_visit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All same-user click/visit pairs with their signed delay, before any window."""
    return attr.click_visit_pairs(read_clicks(spark, tables_dir), read_visits(spark, tables_dir))


ATTRIBUTION_CANDIDATES_SQL = CLICK_VISIT_PAIRS_SQL + " WHERE v.visitTs - c.clickTs BETWEEN 0 AND 259200"


def attribution_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-user pairs inside the 72-hour window, before the campaign lookup."""
    return attr.attribution_candidates(read_clicks(spark, tables_dir), read_visits(spark, tables_dir))


ATTRIBUTED_PAIR_COUNT_SQL = f"SELECT count(*) AS attributed_rows FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a"


def attributed_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of attributed pairs, repeated pairs included."""
    return _attributed(spark, tables_dir).agg(F.count(F.lit(1)).alias("attributed_rows"))


ATTRIBUTION_PREVIEW_SQL = f"""
SELECT * FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a
ORDER BY userId NULLS FIRST, campaignId NULLS FIRST, campaignName NULLS FIRST, chainName NULLS FIRST,
         storeId NULLS FIRST, clickTs NULLS FIRST, visitTs NULLS FIRST, delayHours NULLS FIRST
LIMIT 10
"""


def attribution_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 attributed visits ordered by all columns."""
    return preview(_attributed(spark, tables_dir), 10)


DELAY_CLASS_BREAKDOWN_SQL = """
WITH p AS (SELECT v.visitTs - c.clickTs AS d FROM ad_clicks c JOIN store_visits v ON c.userId = v.userId),
k AS (SELECT * FROM (VALUES ('negative'), ('in_window'), ('late')) t(delay_class))
SELECT k.delay_class, count(p.d) AS pairs
FROM k LEFT JOIN p ON k.delay_class = CASE WHEN p.d < 0 THEN 'negative' WHEN p.d <= 259200 THEN 'in_window' ELSE 'late' END
GROUP BY k.delay_class
"""


def delay_class_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-user pairs split into negative, in-window and late by delay; always three rows."""
    counts = pair_counts.delay_class_counts(
        read_clicks(spark, tables_dir), read_visits(spark, tables_dir), attr.window_seconds(72.0)
    )
    return counts


ATTRIBUTED_DISTINCT_VISITS_SQL = f"""
SELECT count(*) AS attributed_rows,
       count(DISTINCT (userId, storeId, visitTs)) AS distinct_visits,
       count(DISTINCT userId) AS distinct_users
FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a
"""


def attributed_distinct_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct visits (user, store, time) and users the attributed pairs cover."""
    a = _attributed(spark, tables_dir)
    # A struct keeps a null storeId inside a distinct visit instead of skipping the visit.
    visit = F.struct("userId", "storeId", "visitTs")
    return a.agg(
        F.count(F.lit(1)).alias("attributed_rows"),
        F.count_distinct(visit).alias("distinct_visits"),
        F.count_distinct("userId").alias("distinct_users"),
    )


CAMPAIGN_ATTRIBUTION_STATS_SQL = f"""
SELECT campaignId, count(*) AS attributed_pairs, count(DISTINCT userId) AS unique_users,
       CAST((sum(visitTs - clickTs) + 18 * count(*)) // (36 * count(*)) AS BIGINT) / 100.0 AS avg_delay_hours
FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a GROUP BY campaignId
"""


def campaign_attribution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed pairs, distinct users and mean delay per campaign."""
    stats = (
        _attributed(spark, tables_dir)
        .groupBy("campaignId")
        .agg(
            F.count(F.lit(1)).alias("attributed_pairs"),
            F.count_distinct("userId").alias("unique_users"),
            F.sum(_delay_seconds()).alias("delay_seconds"),
        )
    )
    return stats.select(
        "campaignId",
        "attributed_pairs",
        "unique_users",
        rounded_mean_hours("delay_seconds", "attributed_pairs").alias("avg_delay_hours"),
    )


STORE_ATTRIBUTION_STATS_SQL = f"""
SELECT storeId, count(*) AS attributed_pairs, count(DISTINCT userId) AS unique_users,
       count(DISTINCT chainName) AS chains
FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a GROUP BY storeId
"""


def store_attribution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed pairs, distinct users and distinct chains per store."""
    return (
        _attributed(spark, tables_dir)
        .groupBy("storeId")
        .agg(
            F.count(F.lit(1)).alias("attributed_pairs"),
            F.count_distinct("userId").alias("unique_users"),
            F.count_distinct("chainName").alias("chains"),
        )
    )


CHAIN_DAILY_ATTRIBUTION_SQL = f"""
SELECT chainName, CAST(to_timestamp(visitTs) AT TIME ZONE 'UTC' AS DATE) AS visit_date,
       count(*) AS attributed_pairs, count(DISTINCT userId) AS unique_users
FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a GROUP BY 1, 2
"""


def chain_daily_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed pairs and distinct users per chain and UTC visit day."""
    return (
        _attributed(spark, tables_dir)
        .groupBy("chainName", utc_date("visitTs").alias("visit_date"))
        .agg(F.count(F.lit(1)).alias("attributed_pairs"), F.count_distinct("userId").alias("unique_users"))
    )


DELAY_HISTOGRAM_SQL = f"""
SELECT chainName, CAST((visitTs - clickTs) // 3600 AS INTEGER) AS delay_hour, count(*) AS attributed_pairs
FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a GROUP BY 1, 2
"""


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed pairs per chain and whole hour of delay (0 to 72)."""
    hour = ((_delay_seconds() - F.pmod(_delay_seconds(), F.lit(SECONDS_PER_HOUR))) / F.lit(SECONDS_PER_HOUR)).cast("int")
    return (
        _attributed(spark, tables_dir)
        .groupBy("chainName", hour.alias("delay_hour"))
        .agg(F.count(F.lit(1)).alias("attributed_pairs"))
    )


CHAIN_STATS_WINDOW_SWEEP_SQL = " UNION ALL ".join(
    "SELECT {w} AS window_hours, * FROM ({q})".format(
        w=w,
        q=CHAIN_STATS_SQL_TEMPLATE.format(
            attributed=STORE_VISIT_ATTRIBUTION_SQL.replace("259200", str(w * 3600))
        ).replace("ORDER BY total_attributed_visits DESC, chainName", ""),
    )
    for w in WINDOW_SWEEP_HOURS
)


def chain_stats_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain statistics at 24, 48, 72 and 168 hours, from one join at the widest window."""
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir)
    return window_sweep_stats(clicks, visits, campaigns)


TOP_STORES_PER_CHAIN_SQL = f"""
SELECT chainName, rank, storeId, attributed_pairs FROM (
  SELECT chainName, storeId, count(*) AS attributed_pairs,
         CAST(row_number() OVER (PARTITION BY chainName ORDER BY count(*) DESC, storeId) AS INTEGER) AS rank
  FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a
  WHERE chainName IS NOT NULL AND storeId IS NOT NULL
  GROUP BY chainName, storeId) t
WHERE rank <= 5
"""


def top_stores_per_chain(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stores with most attributed pairs in each chain."""
    per_store = (
        _attributed(spark, tables_dir)
        .where(F.col("chainName").isNotNull() & F.col("storeId").isNotNull())
        .groupBy("chainName", "storeId")
        .agg(F.count(F.lit(1)).alias("attributed_pairs"))
    )
    ranked = top_k_per_group(per_store, ["chainName"], [F.desc("attributed_pairs"), F.asc("storeId")], k)
    return ranked.select("chainName", "rank", "storeId", "attributed_pairs")


TOP_CAMPAIGNS_BY_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY attributed_pairs DESC, campaignId) AS INTEGER) AS rank,
       campaignId, attributed_pairs
FROM (SELECT campaignId, count(*) AS attributed_pairs FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a GROUP BY 1) t
ORDER BY rank LIMIT 10
"""


def top_campaigns_by_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with most attributed pairs overall."""
    per_campaign = _attributed(spark, tables_dir).groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("attributed_pairs")
    )
    ranked = top_k(per_campaign, [F.desc("attributed_pairs"), F.asc("campaignId")], k)
    return ranked.select("rank", "campaignId", "attributed_pairs")


USER_CROSS_CHAIN_SQL = f"""
SELECT userId, count(DISTINCT chainName) AS chains, count(*) AS attributed_pairs
FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a GROUP BY userId HAVING count(DISTINCT chainName) >= 2
"""


def user_cross_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose attributed visits span two or more chains."""
    per_user = _attributed(spark, tables_dir).groupBy("userId").agg(
        F.count_distinct("chainName").alias("chains"), F.count(F.lit(1)).alias("attributed_pairs")
    )
    return per_user.where(F.col("chains") >= 2)


HOT_USER_PAIR_LOAD_SQL = """
WITH c AS (SELECT userId, count(*) AS click_rows FROM ad_clicks WHERE userId IS NOT NULL GROUP BY 1),
v AS (SELECT userId, count(*) AS visit_rows FROM store_visits WHERE userId IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY click_rows * visit_rows DESC, userId) AS INTEGER) AS rank,
       userId, click_rows, visit_rows, click_rows * visit_rows AS pairs
FROM c JOIN v USING (userId)
ORDER BY rank LIMIT 100
"""


def hot_user_pair_load(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The users whose clicks x visits give the most join pairs: the hot keys of the user join."""
    load = pair_counts.user_pair_load(read_clicks(spark, tables_dir), read_visits(spark, tables_dir))
    ranked = top_k(load, [F.desc("pairs"), F.asc("userId")], k)
    return ranked.select("rank", "userId", "click_rows", "visit_rows", "pairs")


CHAIN_WEEKLY_TREND_SQL = f"""
WITH w AS (
  SELECT chainName, CAST(date_trunc('week', CAST(to_timestamp(visitTs) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
         count(*) AS attributed_pairs
  FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a GROUP BY 1, 2)
SELECT w.chainName, w.week_start, w.attributed_pairs,
       coalesce(p.attributed_pairs, 0) AS prev_week_pairs,
       w.attributed_pairs - coalesce(p.attributed_pairs, 0) AS change
FROM w LEFT JOIN w p ON p.chainName IS NOT DISTINCT FROM w.chainName AND p.week_start = w.week_start - INTERVAL 7 DAY
"""


def chain_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed pairs per chain and week (Monday start), with last week's count and the change."""
    weekly = (
        _attributed(spark, tables_dir)
        .groupBy("chainName", week_start(utc_date("visitTs")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("attributed_pairs"))
    )
    # One row per chain and week, so the window is small. The row before is
    # last week's only if it is exactly 7 days earlier.
    by_week = Window.partitionBy("chainName").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    prev = F.when(follows, F.lag("attributed_pairs").over(by_week)).otherwise(F.lit(0).cast("long"))
    return weekly.withColumn("prev_week_pairs", prev).withColumn(
        "change", F.col("attributed_pairs") - F.col("prev_week_pairs")
    )


def approx_chain_unique_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per chain among attributed visits."""
    return (
        _attributed(spark, tables_dir)
        .groupBy("chainName")
        .agg(F.approx_count_distinct("userId", rsd).cast("double").alias("approx_unique_users"))
    )


def approx_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delay hours per chain (rank error about 1/accuracy)."""
    q = F.percentile_approx("delayHours", [0.5, 0.9], accuracy)
    return (
        _attributed(spark, tables_dir)
        .groupBy("chainName")
        .agg(q.alias("q"))
        .select("chainName", F.col("q")[0].alias("p50_delay_hours"), F.col("q")[1].alias("p90_delay_hours"))
    )


STORE_CLOCK_SKEW_SQL = """
WITH p AS (SELECT v.storeId, v.visitTs - c.clickTs AS d FROM ad_clicks c JOIN store_visits v ON c.userId = v.userId
           WHERE v.visitTs - c.clickTs BETWEEN -7200 AND 259200)
SELECT storeId, count(*) FILTER (WHERE d < 0) AS skewed_pairs, count(*) FILTER (WHERE d >= 0) AS window_pairs,
       (count(*) FILTER (WHERE d < 0)) / count(*) AS skew_share
FROM p GROUP BY storeId
"""


def store_clock_skew(spark: SparkSession, tables_dir: str, skew_seconds: int = 7200) -> DataFrame:
    """Per store, pairs whose visit is logged up to two hours before the click versus in-window pairs."""
    return pair_counts.store_skew_counts(
        read_clicks(spark, tables_dir), read_visits(spark, tables_dir), skew_seconds, attr.window_seconds(72.0)
    )


STORE_CHAIN_MIX_SQL = f"""
SELECT storeId, chainName, count(*) AS attributed_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY storeId) AS pair_share
FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a GROUP BY storeId, chainName
"""


def store_chain_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and chain: attributed pairs and their share of the store's pairs.

    Attribution takes the chain from the clicked campaign and never checks it
    against the visited store, so a store credited to many chains shows here.
    """
    per_pair = (
        _attributed(spark, tables_dir)
        .groupBy("storeId", "chainName")
        .agg(F.count(F.lit(1)).alias("attributed_pairs"))
    )
    # The window spans the chains of one store: bounded by the dimension.
    store_total = F.sum("attributed_pairs").over(Window.partitionBy("storeId"))
    return per_pair.withColumn("pair_share", F.col("attributed_pairs") / store_total)

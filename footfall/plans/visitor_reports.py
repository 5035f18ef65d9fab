"""Reports on what leads visitors to stores: journeys, lift, retention, own-chain visits and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import utc_date, week_start
from footfall.operators import attribution as attr
from footfall.operators import journeys
from footfall.operators.credit import qualifying_clicks
from footfall.operators.joins import interval_join
from footfall.operators.nearest import with_nearest_before
from footfall.operators.quality import chain_key
from footfall.plans.attribution_reports import STORE_VISIT_ATTRIBUTION_SQL
from footfall.sources.tables import (
    read_attribution_inputs,
    read_campaigns,
    read_click_feed,
    read_clicks,
    read_store_chains,
    read_visit_feed,
    read_visits,
)

CHAIN_STORE_ATTRIBUTION_SQL = f"""
SELECT a.* FROM ({STORE_VISIT_ATTRIBUTION_SQL}) a
WHERE EXISTS (SELECT 1 FROM store_chain s WHERE s.storeId = a.storeId
              AND lower(trim(nfc_normalize(s.chainName))) = lower(trim(nfc_normalize(a.chainName))))
"""


def chain_store_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed visits to stores of the chain that ran the clicked campaign.

    Spellings are matched between the two dimensions only; the attributed rows
    then meet a list of exact (store, chain name) pairs.
    """
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir)
    spelled = campaigns.select("chainName").distinct().select("chainName", chain_key("chainName").alias("chain"))
    stores = read_store_chains(spark, tables_dir).select("storeId", chain_key("chainName").alias("chain"))
    own = stores.join(spelled, "chain").select("storeId", "chainName").distinct()
    attributed = attr.attribute(clicks, visits, campaigns)
    return attributed.join(own, ["storeId", "chainName"], "left_semi").select(*attr.ATTRIBUTED_COLUMNS)


ATTRIBUTION_COMPLETENESS_SQL = """
WITH p AS (
  SELECT CAST(floor(greatest(c.receivedTs, v.receivedTs) / 86400) - floor(v.visitTs / 86400) AS INTEGER) AS days_after
  FROM click_feed c JOIN visit_feed v ON c.userId = v.userId JOIN campaign_ref r ON r.campaignId = c.campaignId
  WHERE v.visitTs - c.clickTs BETWEEN 0 AND 259200),
n AS (SELECT days_after, count(*) AS new_pairs FROM p GROUP BY days_after)
SELECT days_after, new_pairs, sum(new_pairs) OVER (ORDER BY days_after) / sum(new_pairs) OVER () AS known_share FROM n
"""


def attribution_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per number of days after a visit: pairs that became known then, and the share known by then."""
    clicks = read_click_feed(spark, tables_dir).withColumnRenamed("receivedTs", "clickReceived")
    visits = read_visit_feed(spark, tables_dir).drop("storeId").withColumnRenamed("receivedTs", "visitReceived")
    pairs = interval_join(
        clicks,
        visits,
        key="userId",
        left_time="clickTs",
        right_time="visitTs",
        lower=0,
        upper=attr.window_seconds(attr.DEFAULT_WINDOW_HOURS),
    ).join(read_campaigns(spark, tables_dir).select("campaignId"), "campaignId")
    days = F.date_diff(utc_date(F.greatest("clickReceived", "visitReceived")), utc_date("visitTs"))
    daily = pairs.groupBy(days.alias("days_after")).agg(F.count(F.lit(1)).alias("new_pairs"))
    # One row per day of delay: small enough for a window over all of them.
    everything = Window.partitionBy(F.lit(0))
    so_far = everything.orderBy("days_after")
    return daily.select(
        "days_after",
        "new_pairs",
        (F.sum("new_pairs").over(so_far) / F.sum("new_pairs").over(everything)).alias("known_share"),
    )


CAMPAIGN_VISIT_LIFT_SQL = """
WITH c AS (
  SELECT campaignId, userId, clickTs, count(*) AS n FROM ad_clicks
  WHERE userId IS NOT NULL AND campaignId IN (SELECT campaignId FROM campaign_ref)
    AND clickTs BETWEEN (SELECT min(visitTs) FROM store_visits) + 259201 AND (SELECT max(visitTs) FROM store_visits) - 259200
  GROUP BY ALL),
p AS (
  SELECT campaignId, sum(n) FILTER (WHERE visitTs >= clickTs) AS a, sum(n) FILTER (WHERE visitTs < clickTs) AS b
  FROM c JOIN store_visits v ON v.userId = c.userId AND visitTs - clickTs BETWEEN -259201 AND 259200 GROUP BY campaignId),
t AS (SELECT campaignId, sum(n) AS clicks FROM c GROUP BY campaignId)
SELECT campaignId, CAST(clicks AS BIGINT) AS clicks, CAST(coalesce(a, 0) AS BIGINT) AS visits_after,
       CAST(coalesce(b, 0) AS BIGINT) AS visits_before, a / nullif(b, 0) AS lift
FROM t LEFT JOIN p USING (campaignId)
"""


def campaign_visit_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, store visits in the 72 hours after a click against the 72 hours before it.

    Only clicks whose two windows lie inside the visit log count, so that
    neither side is cut short. Repeated rows are summed before the join.
    """
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir)
    window = attr.window_seconds(attr.DEFAULT_WINDOW_HOURS)
    first, last = visits.agg(F.min("visitTs")).scalar(), visits.agg(F.max("visitTs")).scalar()
    counted = (
        qualifying_clicks(clicks, campaigns)
        .where((F.col("clickTs") >= first + window + 1) & (F.col("clickTs") <= last - window))
        .groupBy("userId", "campaignId", "clickTs")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    seen = visits.where(F.col("userId").isNotNull()).groupBy("userId", "visitTs").agg(F.count(F.lit(1)).alias("m"))
    pairs = interval_join(
        counted, seen, key="userId", left_time="clickTs", right_time="visitTs", lower=-window - 1, upper=window
    )
    none, weight, after = F.lit(0).cast("long"), F.col("n") * F.col("m"), F.col("visitTs") >= F.col("clickTs")
    parts = counted.select("campaignId", F.col("n").alias("c"), none.alias("a"), none.alias("b")).unionByName(
        pairs.select(
            "campaignId", none.alias("c"), F.when(after, weight).otherwise(0).alias("a"), F.when(after, 0).otherwise(weight).alias("b")
        )
    )
    return (
        parts.groupBy("campaignId")
        .agg(F.sum("c").alias("clicks"), F.sum("a").alias("visits_after"), F.sum("b").alias("visits_before"))
        .withColumn("lift", F.when(F.col("visits_before") > 0, F.col("visits_after") / F.col("visits_before")))
    )


AD_LED_VISITOR_RETENTION_SQL = """
WITH f AS (SELECT userId, min(visitTs) AS first_ts FROM store_visits WHERE userId IS NOT NULL GROUP BY userId),
g AS (SELECT f.*, EXISTS (SELECT 1 FROM ad_clicks c WHERE c.userId = f.userId
                          AND first_ts - clickTs BETWEEN 0 AND 259200) AS ad_led FROM f),
w AS (SELECT DISTINCT g.userId, ad_led,
             CAST(date_trunc('week', to_timestamp(first_ts) AT TIME ZONE 'UTC') AS DATE) AS cohort_week,
             CAST(date_trunc('week', to_timestamp(visitTs) AT TIME ZONE 'UTC') AS DATE) AS week
      FROM g JOIN store_visits v ON v.userId = g.userId),
n AS (SELECT cohort_week, ad_led, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS visitors
      FROM w GROUP BY ALL)
SELECT *, visitors / max(CASE WHEN week_offset = 0 THEN visitors END) OVER (PARTITION BY cohort_week, ad_led) AS retention
FROM n
"""


def ad_led_visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of new visitors, by whether an ad click led to the first visit: who comes back, and when."""
    known = read_visits(spark, tables_dir).where(F.col("userId").isNotNull())
    week = week_start(utc_date("visitTs"))
    # One row per user and week of activity, with that week's first visit.
    weeks = known.groupBy("userId", week.alias("week")).agg(F.min("visitTs").alias("visitTs"))
    first = weeks.groupBy("userId").agg(F.min("visitTs").alias("visitTs"), F.collect_set("week").alias("weeks"))
    led = with_nearest_before(
        first,
        read_clicks(spark, tables_dir),
        key="userId",
        probe_time=F.col("visitTs"),
        target_time=F.col("clickTs"),
        within=attr.window_seconds(attr.DEFAULT_WINDOW_HOURS),
    )
    cohorts = (
        led.select(week.alias("cohort_week"), F.col("nearest").isNotNull().alias("ad_led"), F.explode("weeks").alias("week"))
        .withColumn("week_offset", (F.date_diff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "ad_led", "week_offset")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    cohort = Window.partitionBy("cohort_week", "ad_led")
    return cohorts.withColumn(
        "retention", F.col("visitors") / F.max(F.when(F.col("week_offset") == 0, F.col("visitors"))).over(cohort)
    )


CONVERSION_PATHS_SQL = """
WITH t AS (SELECT DISTINCT userId, clickTs, chainName FROM ad_clicks JOIN campaign_ref USING (campaignId)
           WHERE userId IS NOT NULL AND chainName IS NOT NULL),
o AS (SELECT *, row_number() OVER u AS i, lead(clickTs) OVER u AS nxt FROM t
      WINDOW u AS (PARTITION BY userId ORDER BY clickTs, chainName)),
k AS (SELECT *, EXISTS (SELECT 1 FROM store_visits v WHERE v.userId = o.userId AND visitTs BETWEEN clickTs AND clickTs + 259200
                        AND (nxt IS NULL OR visitTs < nxt)) AS converts FROM o),
j AS (SELECT *, coalesce(sum(CASE WHEN converts OR nxt IS NULL OR nxt - clickTs > 259200 THEN 1 ELSE 0 END)
        OVER (PARTITION BY userId ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey FROM k),
p AS (SELECT list(chainName ORDER BY i) AS path, bool_or(converts) AS converted FROM j GROUP BY userId, journey)
SELECT path, count(*) AS journeys, count(*) FILTER (WHERE converted) AS conversions FROM p GROUP BY path
"""


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys and conversions per path of chains whose ads a user clicked."""
    return journeys.conversion_paths(*read_attribution_inputs(spark, tables_dir))


def markov_chain_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store visits credited to each chain by what would be lost without its ads."""
    touched = journeys.touches(*read_attribution_inputs(spark, tables_dir))
    return journeys.markov_credit(journeys.journey_steps(touched))

"""Visit-level attribution: which clicks earn credit for a store visit.

Unlike the all-pairs attribution, these operators work on distinct visits
(user, store, time) and distinct clicks (user, campaign, time):

* single-touch models credit each visit to its latest or earliest qualifying
  click (ties to the smallest campaign id);
* the linear model splits each visit equally among its qualifying clicks;
* coverage reports ask whether any click of the user precedes a visit, or
  whether any visit follows a click, within the window.

A qualifying click belongs to the same non-null user, comes 0 to 72 hours
before the visit and names a campaign present in the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import delay_hours
from footfall.operators.attribution import DEFAULT_WINDOW_HOURS, window_seconds
from footfall.operators.joins import interval_join
from footfall.operators.nearest import with_nearest_before

VISIT_KEY = ["userId", "storeId", "visitTs"]
CREDIT_COLUMNS = ["userId", "storeId", "visitTs", "campaignId", "clickTs", "delayHours"]


def distinct_visits(visits: DataFrame) -> DataFrame:
    """Visits as distinct (userId, storeId, visitTs) triples; repeated rows count once."""
    return visits.select(*VISIT_KEY).distinct()


def qualifying_clicks(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(userId, campaignId, clickTs) of non-null users whose campaign is in the dimension; repeats stay."""
    known = campaigns.select("campaignId").distinct()
    return (
        clicks.where(F.col("userId").isNotNull())
        .select("userId", "campaignId", "clickTs")
        .join(known, "campaignId", "left_semi")
    )


def last_click(clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS):
    """Each visit credited to its latest qualifying click."""
    credited = with_nearest_before(
        distinct_visits(visits),
        qualifying_clicks(clicks, campaigns),
        key="userId",
        probe_time=F.col("visitTs"),
        target_time=F.col("clickTs"),
        within=window_seconds(max_hours),
        value="campaignId",
    )
    return _credit(credited, F.col("nearest.time"))


def first_click(clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS):
    """Each visit credited to its earliest qualifying click: the first one after its window opens."""
    window = window_seconds(max_hours)
    credited = with_nearest_before(
        distinct_visits(visits),
        qualifying_clicks(clicks, campaigns),
        key="userId",
        probe_time=F.lit(window) - F.col("visitTs"),
        target_time=-F.col("clickTs"),
        within=window,
        value="campaignId",
    )
    return _credit(credited, -F.col("nearest.time"))


def _credit(credited: DataFrame, click_ts: Column) -> DataFrame:
    return (
        credited.where(F.col("nearest").isNotNull())
        .select(*VISIT_KEY, F.col("nearest.value").alias("campaignId"), click_ts.alias("clickTs"))
        .withColumn("delayHours", delay_hours())
        .select(*CREDIT_COLUMNS)
    )


def linear_credit(clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS):
    """Per campaign: the sum of equal visit shares it earns, and how many visits gave it a share."""
    pairs = interval_join(
        qualifying_clicks(clicks, campaigns).distinct(),
        distinct_visits(visits),
        key="userId",
        left_time="clickTs",
        right_time="visitTs",
        lower=0,
        upper=window_seconds(max_hours),
    )
    # One row per (visit, campaign) with that campaign's number of clicks; the
    # per-visit window then only spans the campaigns of one visit.
    per_campaign = pairs.groupBy(*VISIT_KEY, "campaignId").agg(F.count(F.lit(1)).alias("clicks"))
    visit_clicks = F.sum("clicks").over(Window.partitionBy(*VISIT_KEY))
    shares = per_campaign.withColumn("share", F.col("clicks") / visit_clicks)
    return shares.groupBy("campaignId").agg(
        F.sum("share").alias("credited_visits"), F.count(F.lit(1)).alias("visits_touched")
    )


def visits_with_flag(clicks: DataFrame, visits: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Distinct visits with ``attributed``: whether any click of the same user lies in the window before."""
    found = with_nearest_before(
        distinct_visits(visits),
        clicks,
        key="userId",
        probe_time=F.col("visitTs"),
        target_time=F.col("clickTs"),
        within=window_seconds(max_hours),
    )
    return found.select(*VISIT_KEY, F.col("nearest").isNotNull().alias("attributed"))


def unattributed_visits(clicks: DataFrame, visits: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Distinct visits without any click of the same user in the window before them."""
    return visits_with_flag(clicks, visits, max_hours).where(~F.col("attributed")).select(*VISIT_KEY)


def visit_attribution_rate(clicks: DataFrame, visits: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Per store: distinct visits, those preceded by a click within the window, and the share."""
    per_store = visits_with_flag(clicks, visits, max_hours).groupBy("storeId").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("attributed").alias("attributed_visits")
    )
    return per_store.withColumn("attribution_rate", F.col("attributed_visits") / F.col("visits"))


def click_conversion(clicks: DataFrame, visits: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Per campaign: click rows, those followed by a same-user visit within the window, and the rate."""
    counted = clicks.groupBy("userId", "campaignId", "clickTs").agg(F.count(F.lit(1)).alias("n"))
    followed = with_nearest_before(
        counted,
        visits,
        key="userId",
        probe_time=-F.col("clickTs"),
        target_time=-F.col("visitTs"),
        within=window_seconds(max_hours),
    )
    per_campaign = followed.groupBy("campaignId").agg(
        F.sum("n").alias("clicks"),
        F.sum(F.when(F.col("nearest").isNotNull(), F.col("n")).otherwise(0)).alias("converted_clicks"),
    )
    return per_campaign.withColumn("conversion_rate", F.col("converted_clicks") / F.col("clicks"))

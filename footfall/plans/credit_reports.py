"""Visit-level credit and coverage reports over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import credit
from footfall.sources.tables import read_attribution_inputs, read_clicks, read_visits

_VISIT_PAIRS_SQL = """
WITH v AS (SELECT DISTINCT userId, storeId, visitTs FROM store_visits),
c AS (SELECT DISTINCT userId, campaignId, clickTs FROM ad_clicks
      WHERE userId IS NOT NULL AND campaignId IN (SELECT campaignId FROM campaign_ref)),
p AS (SELECT v.userId, v.storeId, v.visitTs, c.campaignId, c.clickTs FROM v JOIN c ON v.userId = c.userId
      WHERE v.visitTs - c.clickTs BETWEEN 0 AND 259200)
"""

LAST_CLICK_ATTRIBUTION_SQL = (
    _VISIT_PAIRS_SQL
    + """
SELECT userId, storeId, visitTs, campaignId, clickTs, (visitTs - clickTs) / 3600 AS delayHours FROM (
  SELECT p.*, row_number() OVER (PARTITION BY userId, storeId, visitTs ORDER BY clickTs DESC, campaignId) AS rn
  FROM p) t WHERE rn = 1
"""
)

FIRST_CLICK_ATTRIBUTION_SQL = (
    _VISIT_PAIRS_SQL
    + """
SELECT userId, storeId, visitTs, campaignId, clickTs, (visitTs - clickTs) / 3600 AS delayHours FROM (
  SELECT p.*, row_number() OVER (PARTITION BY userId, storeId, visitTs ORDER BY clickTs, campaignId) AS rn
  FROM p) t WHERE rn = 1
"""
)

LINEAR_ATTRIBUTION_CREDIT_SQL = (
    _VISIT_PAIRS_SQL
    + """
, k AS (SELECT *, count(*) OVER (PARTITION BY userId, storeId, visitTs) AS n FROM p)
SELECT campaignId, sum(1.0 / n) AS credited_visits,
       count(DISTINCT (userId, storeId, visitTs)) AS visits_touched
FROM k GROUP BY campaignId
"""
)

_ANY_CLICK_SQL = """
WITH v AS (SELECT DISTINCT userId, storeId, visitTs FROM store_visits),
f AS (SELECT v.*, EXISTS (SELECT 1 FROM ad_clicks c WHERE c.userId = v.userId
                          AND v.visitTs - c.clickTs BETWEEN 0 AND 259200) AS hit FROM v)
"""

VISIT_ATTRIBUTION_RATE_SQL = (
    _ANY_CLICK_SQL
    + """
SELECT storeId, count(*) AS visits, count(*) FILTER (WHERE hit) AS attributed_visits,
       (count(*) FILTER (WHERE hit)) / count(*) AS attribution_rate
FROM f GROUP BY storeId
"""
)

UNATTRIBUTED_VISITS_SQL = _ANY_CLICK_SQL + "SELECT userId, storeId, visitTs FROM f WHERE NOT hit"

CAMPAIGN_CLICK_CONVERSION_SQL = """
WITH f AS (SELECT c.campaignId, EXISTS (SELECT 1 FROM store_visits v WHERE v.userId = c.userId
                                         AND v.visitTs - c.clickTs BETWEEN 0 AND 259200) AS hit
           FROM ad_clicks c)
SELECT campaignId, count(*) AS clicks, count(*) FILTER (WHERE hit) AS converted_clicks,
       (count(*) FILTER (WHERE hit)) / count(*) AS conversion_rate
FROM f GROUP BY campaignId
"""


def last_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct visit credited to its latest qualifying click within 72 hours."""
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir)
    return credit.last_click(clicks, visits, campaigns)


def first_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct visit credited to its earliest qualifying click within 72 hours."""
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir)
    return credit.first_click(clicks, visits, campaigns)


def linear_attribution_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit credit split equally among qualifying clicks, totalled per campaign."""
    clicks, visits, campaigns = read_attribution_inputs(spark, tables_dir)
    return credit.linear_credit(clicks, visits, campaigns)


def visit_attribution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the share of distinct visits preceded by a same-user click within 72 hours."""
    return credit.visit_attribution_rate(read_clicks(spark, tables_dir), read_visits(spark, tables_dir))


def unattributed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visits with no same-user click in the 72 hours before them."""
    return credit.unattributed_visits(read_clicks(spark, tables_dir), read_visits(spark, tables_dir))


def campaign_click_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, the share of clicks followed by a same-user visit within 72 hours."""
    return credit.click_conversion(read_clicks(spark, tables_dir), read_visits(spark, tables_dir))

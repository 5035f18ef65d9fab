"""Campaign performance feed: parsing, cleaning, validation and reporting queries.

All of these are narrow scans of the feed plus, for the reports, one
aggregation with map-side partial aggregation; none joins or broadcasts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import campaigns as camp
from footfall.operators.topk import top_k_per_group
from footfall.session import dataset_dir
from footfall.sources.runs import add_run
from footfall.sources.tables import read_campaign_perf

# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the parse and validity rules restated in SQL.
# ---------------------------------------------------------------------------

PARSED_CAMPAIGNS_SQL = r"""
WITH s AS (
  SELECT *, replace(replace(acquisitionCost, '$', ''), ',', '') AS cost_text,
         split_part(duration, ' ', 1) AS dur_text
  FROM campaign_perf),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(cost_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]? *')
           THEN CAST(regexp_replace(trim(cost_text), '[dDfF]$', '') AS DOUBLE)
         WHEN regexp_full_match(cost_text, ' *[+-]?NaN *') THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(cost_text, ' *[+]?Infinity *') THEN CAST('Infinity' AS DOUBLE)
         WHEN regexp_full_match(cost_text, ' *-Infinity *') THEN CAST('-Infinity' AS DOUBLE)
    END AS acquisitionCostUsd,
    CASE WHEN regexp_full_match(dur_text, '[+-]?[0-9]+') THEN TRY_CAST(dur_text AS INTEGER) END AS durationDays,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])')
           THEN make_date(CAST(split_part(date, '-', 1) AS INTEGER), CAST(split_part(date, '-', 2) AS INTEGER), 1)
                + (CAST(split_part(date, '-', 3) AS INTEGER) - 1)
    END AS parsedDate
  FROM s),
f AS (
  SELECT *,
    (campaignId IS NULL OR conversionRate IS NULL OR roi IS NULL OR clicks IS NULL OR impressions IS NULL
     OR engagementScore IS NULL OR acquisitionCostUsd IS NULL OR durationDays IS NULL OR parsedDate IS NULL)
      AS malformed,
    CASE WHEN isnan(conversionRate) OR NOT (conversionRate >= 0 AND conversionRate <= 1) THEN 'conversion_rate'
         WHEN isnan(acquisitionCostUsd) OR NOT (acquisitionCostUsd > 0) THEN 'cost'
         WHEN clicks < 0 THEN 'clicks'
         WHEN impressions < 0 THEN 'impressions' END AS reason
  FROM p)
"""

_CLEAN_SELECT = """campaignId, company, channelUsed, customerSegment, conversionRate, acquisitionCostUsd,
       durationDays, roi, clicks, impressions, engagementScore, parsedDate AS date"""

CAMPAIGN_PARSED_ROWS_SQL = PARSED_CAMPAIGNS_SQL + f"SELECT {_CLEAN_SELECT} FROM f WHERE NOT malformed"

CAMPAIGN_CLEANING_QUARANTINE_SQL = (
    PARSED_CAMPAIGNS_SQL + f"SELECT {_CLEAN_SELECT} FROM f WHERE NOT malformed AND reason IS NULL"
)

_VALID = f"({CAMPAIGN_CLEANING_QUARANTINE_SQL})"

ACQUISITION_COST_PARSE_SQL = PARSED_CAMPAIGNS_SQL + "SELECT campaignId, acquisitionCost, acquisitionCostUsd FROM f"
DURATION_DAYS_PARSE_SQL = PARSED_CAMPAIGNS_SQL + "SELECT campaignId, duration, durationDays FROM f"
CAMPAIGN_DATE_PARSE_SQL = PARSED_CAMPAIGNS_SQL + "SELECT campaignId, date, parsedDate FROM f"

CAMPAIGN_RANGE_REJECTS_SQL = PARSED_CAMPAIGNS_SQL + "SELECT campaignId, reason FROM f WHERE NOT malformed AND reason IS NOT NULL"

CAMPAIGN_VALID_COUNT_SQL = (
    PARSED_CAMPAIGNS_SQL
    + """
SELECT count(*) AS input_rows, count(*) FILTER (WHERE malformed) AS malformed_rows,
       count(*) FILTER (WHERE NOT malformed AND reason IS NOT NULL) AS rejected_rows,
       count(*) FILTER (WHERE NOT malformed AND reason IS NULL) AS valid_rows
FROM f
"""
)

CAMPAIGN_REQUIRED_FIELDS_CHECK_SQL = """
SELECT campaignId, concat_ws(',',
    CASE WHEN campaignId IS NULL THEN 'campaignId' END, CASE WHEN duration IS NULL THEN 'duration' END,
    CASE WHEN conversionRate IS NULL THEN 'conversionRate' END,
    CASE WHEN acquisitionCost IS NULL THEN 'acquisitionCost' END, CASE WHEN roi IS NULL THEN 'roi' END,
    CASE WHEN clicks IS NULL THEN 'clicks' END, CASE WHEN impressions IS NULL THEN 'impressions' END,
    CASE WHEN engagementScore IS NULL THEN 'engagementScore' END, CASE WHEN date IS NULL THEN 'date' END) AS missing
FROM campaign_perf
WHERE campaignId IS NULL OR duration IS NULL OR conversionRate IS NULL OR acquisitionCost IS NULL OR roi IS NULL
   OR clicks IS NULL OR impressions IS NULL OR engagementScore IS NULL OR date IS NULL
"""

CAMPAIGN_ID_REPEATS_SQL = """
SELECT campaignId, count(*) AS row_count, count(DISTINCT campaign_perf) AS distinct_rows
FROM campaign_perf GROUP BY campaignId HAVING count(*) >= 2
"""

CHANNEL_PERFORMANCE_SQL = f"""
SELECT channelUsed, count(*) AS campaigns, avg(conversionRate) AS avg_conversion_rate, avg(roi) AS avg_roi,
       sum(clicks) AS total_clicks, sum(impressions) AS total_impressions,
       CASE WHEN sum(impressions) = 0 THEN NULL ELSE sum(clicks) / sum(impressions) END AS ctr
FROM {_VALID} v GROUP BY channelUsed
"""

COMPANY_CAMPAIGN_SUMMARY_SQL = f"""
SELECT company, count(*) AS rows, count(DISTINCT campaignId) AS distinct_campaigns,
       sum(acquisitionCostUsd) AS total_cost_usd, avg(roi) AS avg_roi
FROM {_VALID} v GROUP BY company
"""

MONTHLY_ACQUISITION_COST_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
       sum(acquisitionCostUsd) AS total_cost_usd, avg(acquisitionCostUsd) AS avg_cost_usd
FROM {_VALID} v GROUP BY 1
"""

SEGMENT_CHANNEL_ROI_SQL = f"""
SELECT customerSegment, channelUsed, count(*) AS rows, avg(roi) AS avg_roi, avg(conversionRate) AS avg_conversion_rate
FROM {_VALID} v GROUP BY 1, 2
"""

COMPANY_CHANNEL_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(company, channelUsed) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       company, channelUsed, count(*) AS rows, sum(acquisitionCostUsd) AS total_cost_usd
FROM {_VALID} v GROUP BY ROLLUP (company, channelUsed)
"""

TOP_ROI_CAMPAIGNS_PER_CHANNEL_SQL = f"""
SELECT channelUsed, rank, campaignId, roi, date, company FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY channelUsed ORDER BY roi DESC, campaignId, date) AS INTEGER) AS rank
  FROM {_VALID} v WHERE channelUsed IS NOT NULL) t
WHERE rank <= 3
"""

CAMPAIGN_CLICK_THROUGH_RATE_SQL = f"""
SELECT campaignId, date, clicks, impressions,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr
FROM {_VALID} v
"""

CAMPAIGN_PERF_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values FROM campaign_perf"
    for c in camp.RAW_COLUMNS
)


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_campaign_perf(spark, tables_dir)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return camp.split(_raw(spark, tables_dir)).valid


def acquisition_cost_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row's cost text and its value in dollars (null when it does not parse)."""
    return camp.with_parsed(_raw(spark, tables_dir)).select("campaignId", "acquisitionCost", "acquisitionCostUsd")


def duration_days_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row's duration text and the integer before its first space."""
    return camp.with_parsed(_raw(spark, tables_dir)).select("campaignId", "duration", "durationDays")


def campaign_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row's date text and the parsed date (excess days roll into the next month)."""
    return camp.with_parsed(_raw(spark, tables_dir)).select("campaignId", "date", "parsedDate")


def campaign_cleaning_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid clean rows; malformed rows are set aside instead of failing the job.

    Two tables are written under ``out_dir``: ``quarantine``, the malformed raw
    rows with their failing fields, and ``counts``, one row with the number of
    input, malformed, rejected and valid rows.
    """
    base = out_dir or dataset_dir(spark, tables_dir, "campaign_cleaning")
    raw = _raw(spark, tables_dir)
    result = camp.split(raw)
    add_run(result.quarantine, f"{base}/quarantine")
    add_run(camp.row_counts(raw), f"{base}/counts")
    return result.valid


def campaign_parsed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All well-formed rows in the 12 clean columns, before the range rules."""
    return camp.parsed_rows(_raw(spark, tables_dir))


def campaign_range_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed rows dropped by a range rule, with the first rule each breaks."""
    return camp.split(_raw(spark, tables_dir)).rejected.select("campaignId", "reason")


def campaign_valid_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input, malformed, rejected and valid row counts from one scan."""
    return camp.row_counts(_raw(spark, tables_dir))


def campaign_required_fields_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that cannot bind to the typed record, with the names of their null mandatory fields."""
    return camp.missing_required(_raw(spark, tables_dir))


def campaign_id_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign numbers reported more than once, with their count of distinct full rows."""
    raw = _raw(spark, tables_dir)
    # A struct of all columns counts rows with nulls too; NaN equals NaN in grouping.
    whole_row = F.struct(*raw.columns)
    per_id = raw.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows")
    )
    return per_id.where(F.col("row_count") >= 2)


def campaign_perf_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed column: non-null and exact distinct non-null value counts (16 rows)."""
    raw = _raw(spark, tables_dir)
    # One aggregation per column: each reads that column alone, where a single
    # aggregation would copy every whole row once per distinct count.
    profiles = [
        raw.select(c).agg(
            F.lit(c).alias("column_name"), F.count(c).alias("non_null"), F.count_distinct(c).alias("distinct_values")
        )
        for c in raw.columns
    ]
    return reduce(DataFrame.unionByName, profiles)


def channel_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel over valid rows: rows, mean conversion and ROI, total clicks and impressions, CTR."""
    per_channel = _valid(spark, tables_dir).groupBy("channelUsed").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.avg("conversionRate").alias("avg_conversion_rate"),
        F.avg("roi").alias("avg_roi"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("impressions").alias("total_impressions"),
    )
    ctr = F.when(F.col("total_impressions") != 0, F.col("total_clicks") / F.col("total_impressions"))
    return per_channel.withColumn("ctr", ctr)


def company_campaign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser over valid rows: rows, distinct campaigns, total cost and mean ROI."""
    return _valid(spark, tables_dir).groupBy("company").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("campaignId").alias("distinct_campaigns"),
        F.sum("acquisitionCostUsd").alias("total_cost_usd"),
        F.avg("roi").alias("avg_roi"),
    )


def monthly_acquisition_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total and mean acquisition cost per calendar month of the campaign date."""
    return (
        _valid(spark, tables_dir)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("acquisitionCostUsd").alias("total_cost_usd"),
            F.avg("acquisitionCostUsd").alias("avg_cost_usd"),
        )
    )


def segment_channel_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ROI and conversion rate per (customer segment, channel)."""
    return _valid(spark, tables_dir).groupBy("customerSegment", "channelUsed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("roi").alias("avg_roi"),
        F.avg("conversionRate").alias("avg_conversion_rate"),
    )


def company_channel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and cost per (company, channel), subtotals per company (level 1) and a grand total (level 2)."""
    rolled = _valid(spark, tables_dir).rollup("company", "channelUsed").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("acquisitionCostUsd").alias("total_cost_usd"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "company", "channelUsed", "rows", "total_cost_usd")


def top_roi_campaigns_per_channel(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` valid rows with the highest ROI per channel (ties: campaignId, then date)."""
    rows = _valid(spark, tables_dir).where(F.col("channelUsed").isNotNull())
    ranked = top_k_per_group(rows, ["channelUsed"], [F.desc("roi"), F.asc("campaignId"), F.asc("date")], k)
    return ranked.select("channelUsed", "rank", "campaignId", "roi", "date", "company")


def campaign_click_through_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate of each valid row (null when there are no impressions)."""
    v = _valid(spark, tables_dir)
    return v.select(
        "campaignId",
        "date",
        "clicks",
        "impressions",
        F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")).alias("ctr"),
    )


def approx_roi_quantiles_by_channel(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate ROI quartiles per channel over valid rows (rank error about 1/accuracy)."""
    q = F.percentile_approx("roi", [0.25, 0.5, 0.75], accuracy)
    return (
        _valid(spark, tables_dir)
        .groupBy("channelUsed")
        .agg(q.alias("q"))
        .select(
            "channelUsed",
            F.col("q")[0].alias("q25_roi"),
            F.col("q")[1].alias("q50_roi"),
            F.col("q")[2].alias("q75_roi"),
        )
    )


CHANNEL_DAILY_SPEND_SQL = f"""
WITH v AS (SELECT channelUsed, date, acquisitionCostUsd AS cost, greatest(durationDays, 1) AS days FROM {_VALID} v),
r AS (SELECT unnest(range(0, least(days, date_diff('day', date, (SELECT max(date) FROM v)) + 1))) AS i, * FROM v)
SELECT date + CAST(i AS INTEGER) AS day, channelUsed, count(*) AS running_campaigns, sum(cost / days) AS spend_usd FROM r GROUP BY ALL
"""


def channel_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running campaigns and their cost per channel and day, each cost spread over its campaign's days.

    Rows of one channel, date and duration are summed before days are listed, so
    what is listed is set by the calendar and not by the number of campaigns. The
    report ends with the latest date of any campaign.
    """
    valid = _valid(spark, tables_dir)
    days = F.greatest("durationDays", F.lit(1))
    groups = valid.groupBy("channelUsed", "date", days.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("acquisitionCostUsd").alias("cost")
    )
    end = F.lit(valid.agg(F.max("date")).first()[0]).cast("date")
    running = F.sequence("date", F.least(F.date_add("date", F.least("days", F.date_diff(end, "date") + 1) - 1), end))
    daily = groups.select(F.explode(running).alias("day"), "channelUsed", "n", (F.col("cost") / F.col("days")).alias("cost"))
    return daily.groupBy("day", "channelUsed").agg(F.sum("n").alias("running_campaigns"), F.sum("cost").alias("spend_usd"))

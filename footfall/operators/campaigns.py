"""Cleaning and validating the campaign performance feed.

A raw row is *malformed* when a field that the typed record cannot leave empty
is null (campaignId, conversionRate, roi, clicks, impressions,
engagementScore) or when acquisitionCost, duration or date is null or does not
parse. A well-formed row is parsed into the 12 clean columns and is *valid*
when it passes the four range rules, checked in this order:

1. ``conversion_rate``: 0 <= conversionRate <= 1 (NaN fails);
2. ``cost``: acquisitionCostUsd > 0 (NaN fails, +Infinity passes);
3. ``clicks``: clicks >= 0;
4. ``impressions``: impressions >= 0.

Nothing else is checked: negative ROI or duration, clicks above impressions
and repeated campaign ids all pass.

Two policies share these rules. The strict job fails on the first malformed
row (a ``raise_error`` inside the same predicate that filters, so no optimizer
reordering can hide a malformed row behind a range filter). The quarantine
policy routes malformed rows aside with the names of their failing fields.
Both are single narrow stages with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.parsing import parse_campaign_date, parse_cost_usd, parse_duration_days

CLEAN_COLUMNS = [f.name for f in schemas.CAMPAIGN_CLEAN.fields]
RAW_COLUMNS = [f.name for f in schemas.CAMPAIGN_RAW.fields]

# Fields that fail a row when null, and the parsed fields that fail it when
# they do not parse, in feed order.
_NON_NULL_FIELDS = ("campaignId", "conversionRate", "roi", "clicks", "impressions", "engagementScore")
_PARSED_FIELDS = {
    "duration": "durationDays",
    "acquisitionCost": "acquisitionCostUsd",
    "date": "parsedDate",
}

def with_parsed(raw: DataFrame) -> DataFrame:
    """Add acquisitionCostUsd, durationDays and parsedDate (null where text does not parse)."""
    return raw.select(
        *raw.columns,
        parse_cost_usd("acquisitionCost").alias("acquisitionCostUsd"),
        parse_duration_days("duration").alias("durationDays"),
        parse_campaign_date("date").alias("parsedDate"),
    )


def failing_fields() -> Column:
    """Array of the names of a row's failing fields in feed order; empty when well formed.

    Applies to a frame that already has the parsed columns (see ``with_parsed``).
    """
    checks = []
    for name in RAW_COLUMNS:
        if name in _NON_NULL_FIELDS:
            checks.append(F.when(F.col(name).isNull(), F.lit(name)))
        elif name in _PARSED_FIELDS:
            checks.append(F.when(F.col(_PARSED_FIELDS[name]).isNull(), F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def is_malformed() -> Column:
    """True for a parsed row that the typed record cannot hold."""
    cond = None
    for name in _NON_NULL_FIELDS:
        c = F.col(name).isNull()
        cond = c if cond is None else cond | c
    for parsed_name in _PARSED_FIELDS.values():
        cond = cond | F.col(parsed_name).isNull()
    return cond


def first_failed_rule() -> Column:
    """Name of the first range rule a well-formed parsed row breaks, or null when valid."""
    rate = F.col("conversionRate")
    cost = F.col("acquisitionCostUsd")
    return (
        F.when(~((rate >= 0) & (rate <= 1)) | F.isnan(rate), F.lit("conversion_rate"))
        .when(~(cost > 0) | F.isnan(cost), F.lit("cost"))
        .when(F.col("clicks") < 0, F.lit("clicks"))
        .when(F.col("impressions") < 0, F.lit("impressions"))
    )


def is_valid() -> Column:
    return first_failed_rule().isNull()


def to_clean(parsed: DataFrame) -> DataFrame:
    """Project a parsed frame to the 12 clean columns, in clean-record order."""
    return parsed.select(
        "campaignId",
        "company",
        "channelUsed",
        "customerSegment",
        "conversionRate",
        "acquisitionCostUsd",
        "durationDays",
        "roi",
        "clicks",
        "impressions",
        "engagementScore",
        F.col("parsedDate").alias("date"),
    )


def parsed_rows(raw: DataFrame) -> DataFrame:
    """Well-formed rows in the 12 clean columns, before any range rule."""
    parsed = with_parsed(raw)
    return to_clean(parsed.where(~is_malformed()))


def clean_valid(raw: DataFrame) -> DataFrame:
    """Valid clean rows; malformed rows are skipped (see ``split`` to keep them)."""
    return parsed_rows(raw).where(is_valid())


def clean_strict(raw: DataFrame) -> DataFrame:
    """Valid clean rows; evaluating the result fails if any row is malformed."""
    parsed = with_parsed(raw)
    message = F.concat(
        F.lit("malformed campaign row: campaignId="),
        F.coalesce(F.col("campaignId").cast("string"), F.lit("null")),
        F.lit(" fields="),
        F.array_join(failing_fields(), ","),
    )
    keep = F.when(is_malformed(), F.raise_error(message).cast("boolean")).otherwise(is_valid())
    return to_clean(parsed.where(keep))


@dataclass
class CleaningResult:
    """Valid clean rows, well-formed rows rejected by a range rule, and quarantined raw rows."""

    valid: DataFrame
    rejected: DataFrame
    quarantine: DataFrame


def split(raw: DataFrame) -> CleaningResult:
    """Route every raw row to exactly one of valid, rejected or quarantine.

    The three outputs are lazy views over one parsed projection; each action
    rescans the feed, which is a single narrow stage.
    """
    parsed = with_parsed(raw).withColumn("__failing", failing_fields())
    malformed = F.size("__failing") > 0
    quarantine = parsed.where(malformed).select(*RAW_COLUMNS, F.array_join("__failing", ",").alias("reason"))
    wellformed = parsed.where(~malformed).withColumn("reason", first_failed_rule())
    valid = to_clean(wellformed.where(F.col("reason").isNull()))
    rejected = wellformed.where(F.col("reason").isNotNull()).select(*to_clean(wellformed).columns, "reason")
    return CleaningResult(valid=valid, rejected=rejected, quarantine=quarantine)


def row_counts(raw: DataFrame) -> DataFrame:
    """One row: input_rows, malformed_rows, rejected_rows, valid_rows, from one scan."""
    parsed = with_parsed(raw)
    malformed = is_malformed()
    valid = ~malformed & is_valid()
    rejected = ~malformed & ~is_valid()
    return parsed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(malformed, 1)).alias("malformed_rows"),
        F.count(F.when(rejected, 1)).alias("rejected_rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
    )


def missing_required(raw: DataFrame) -> DataFrame:
    """Rows with a null mandatory field: campaignId and the null fields' names joined by ','."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.CAMPAIGN_REQUIRED])
    missing = F.array_join(F.filter(names, lambda x: x.isNotNull()), ",")
    any_null = None
    for c in schemas.CAMPAIGN_REQUIRED:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return raw.where(any_null).select("campaignId", missing.alias("missing"))


def bind_required(raw: DataFrame) -> DataFrame:
    """The raw rows unchanged; evaluating them fails on a row with a null mandatory field.

    This is what binding the feed to its typed record does: numeric fields and
    the three parsed texts cannot be empty. The check sits in the same
    projection as the columns, so no pruning can skip it.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.CAMPAIGN_REQUIRED])
    missing = F.array_join(F.filter(names, lambda x: x.isNotNull()), ",")
    check = F.when(
        missing != "",
        F.raise_error(F.concat(F.lit("campaign row lacks mandatory fields: "), missing)),
    )
    return raw.where(check.isNull())

"""Fixed schemas of the input and output records.

Inputs are read under these schemas, never inferred: a missing column fails when
the plan is built, and a column of another type is cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CLICK = _struct(("userId", StringType()), ("campaignId", StringType()), ("clickTs", LongType()))

VISIT = _struct(("userId", StringType()), ("storeId", StringType()), ("visitTs", LongType()))

CAMPAIGN_REF = _struct(
    ("campaignId", StringType()), ("campaignName", StringType()), ("chainName", StringType())
)

# The logs with the time each row was received.
CLICK_FEED = _struct(*[(f.name, f.dataType) for f in CLICK.fields], ("receivedTs", LongType()))

VISIT_FEED = _struct(*[(f.name, f.dataType) for f in VISIT.fields], ("receivedTs", LongType()))

STORE_CHAIN = _struct(("storeId", StringType()), ("chainName", StringType()))

CANDIDATE = _struct(
    ("userId", StringType()),
    ("campaignId", StringType()),
    ("storeId", StringType()),
    ("clickTs", LongType()),
    ("visitTs", LongType()),
    ("delayHours", DoubleType()),
)

ATTRIBUTED_VISIT = _struct(
    ("userId", StringType()),
    ("campaignId", StringType()),
    ("campaignName", StringType()),
    ("chainName", StringType()),
    ("storeId", StringType()),
    ("clickTs", LongType()),
    ("visitTs", LongType()),
    ("delayHours", DoubleType()),
)

# The 16 fields of the campaign performance feed, in feed order.
CAMPAIGN_RAW = _struct(
    ("campaignId", IntegerType()),
    ("company", StringType()),
    ("campaignType", StringType()),
    ("targetAudience", StringType()),
    ("duration", StringType()),
    ("channelUsed", StringType()),
    ("conversionRate", DoubleType()),
    ("acquisitionCost", StringType()),
    ("roi", DoubleType()),
    ("location", StringType()),
    ("language", StringType()),
    ("clicks", IntegerType()),
    ("impressions", IntegerType()),
    ("engagementScore", IntegerType()),
    ("customerSegment", StringType()),
    ("date", StringType()),
)

CAMPAIGN_CLEAN = _struct(
    ("campaignId", IntegerType()),
    ("company", StringType()),
    ("channelUsed", StringType()),
    ("customerSegment", StringType()),
    ("conversionRate", DoubleType()),
    ("acquisitionCostUsd", DoubleType()),
    ("durationDays", IntegerType()),
    ("roi", DoubleType()),
    ("clicks", IntegerType()),
    ("impressions", IntegerType()),
    ("engagementScore", IntegerType()),
    ("date", DateType()),
)

# Fields of the raw record that a typed binding cannot leave empty: primitive
# numbers, plus the three texts that the cleaning step parses.
CAMPAIGN_REQUIRED = (
    "campaignId",
    "duration",
    "conversionRate",
    "acquisitionCost",
    "roi",
    "clicks",
    "impressions",
    "engagementScore",
    "date",
)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types.

    Fails at plan time when a column is missing; extra columns are dropped.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; expected {schema.simpleString()}")
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )

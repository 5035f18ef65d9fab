"""Click-to-store attribution.

A click and a store visit of the same user form a pair; a pair is attributed
when the visit comes 0 to ``max_hours`` hours after the click, both ends
inclusive. Every pair counts: a visit with three qualifying clicks gives three
rows, repeated input rows multiply, and nothing is ranked or deduplicated.
Attributed pairs are then enriched with the campaign's name and retail chain by
an inner join to the campaign dimension, so null or unknown campaigns vanish
and a campaign with two dimension rows gives two rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import SECONDS_PER_HOUR, delay_hours
from footfall.operators.joins import interval_join, tiled_join

DEFAULT_WINDOW_HOURS = 72.0

CANDIDATE_COLUMNS = ["userId", "campaignId", "storeId", "clickTs", "visitTs", "delayHours"]
ATTRIBUTED_COLUMNS = [
    "userId",
    "campaignId",
    "campaignName",
    "chainName",
    "storeId",
    "clickTs",
    "visitTs",
    "delayHours",
]


def window_seconds(max_hours: float) -> int:
    """Largest whole delay in seconds that is still within ``max_hours``."""
    if max_hours < 0:
        raise ValueError("max_hours must be >= 0")
    return int(math.floor(max_hours * SECONDS_PER_HOUR))


def _visit_side(visits: DataFrame) -> DataFrame:
    return visits.select("userId", "storeId", "visitTs")


def _click_side(clicks: DataFrame) -> DataFrame:
    return clicks.select("userId", "campaignId", "clickTs")


def click_visit_pairs(clicks: DataFrame, visits: DataFrame) -> DataFrame:
    """Every click/visit pair of one non-null user with its signed delay, before any window.

    This is inherently the full per-user product, dealt out in tiles so that no
    task gets all of a heavy user's; prefer ``attribution_candidates`` whenever a
    window bounds the delay.
    """
    pairs = tiled_join(_click_side(clicks), _visit_side(visits), key="userId")
    return pairs.select(*CANDIDATE_COLUMNS[:-1], delay_hours().alias("delayHours"))


def attribution_candidates(
    clicks: DataFrame,
    visits: DataFrame,
    max_hours: float = DEFAULT_WINDOW_HOURS,
    *,
    lower_seconds: int = 0,
    bucket_seconds: int | None = None,
    replicate: str = "right",
    salt: int = 1,
) -> DataFrame:
    """Pairs of one user with ``lower_seconds <= visitTs - clickTs <= max_hours * 3600``.

    Planned as a bucketed interval join; ``replicate='right'`` copies visits
    (usually the smaller log) into the buckets they can reach.
    """
    pairs = interval_join(
        _click_side(clicks),
        _visit_side(visits),
        key="userId",
        left_time="clickTs",
        right_time="visitTs",
        lower=lower_seconds,
        upper=window_seconds(max_hours),
        replicate=replicate,
        bucket_seconds=bucket_seconds,
        salt=salt,
    )
    return pairs.select(*CANDIDATE_COLUMNS[:-1], delay_hours().alias("delayHours"))


def enrich(candidates: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add campaignName and chainName by an inner join on the exact campaignId.

    Spark broadcasts the dimension while its size in bytes is under the session's threshold.
    """
    dim = campaigns.select("campaignId", "campaignName", "chainName")
    return candidates.join(dim, "campaignId", "inner").select(*ATTRIBUTED_COLUMNS)


def attribute(
    clicks: DataFrame,
    visits: DataFrame,
    campaigns: DataFrame,
    max_hours: float = DEFAULT_WINDOW_HOURS,
    *,
    bucket_seconds: int | None = None,
    salt: int = 1,
) -> DataFrame:
    """Attributed visits: windowed click/visit pairs enriched with campaign and chain."""
    candidates = attribution_candidates(clicks, visits, max_hours, bucket_seconds=bucket_seconds, salt=salt)
    return enrich(candidates, campaigns)

"""Join building blocks: an interval join by time buckets, and a full join in tiles.

Interval join
-------------
Pairing clicks and visits of one user "within 72 hours" is an equi-join on the
user plus a range condition on time. Joined on the user alone, a heavy user
with c clicks and v visits costs c * v comparisons even though most pairs fall
outside the window, and all of that user's rows land in one task.

``interval_join`` adds a time bucket to the join key. The side that is not
replicated gets one bucket, ``floor(ts / width)``; each row of the replicated
side is sent to every bucket its range can reach (two buckets when ``width``
equals the range length). Each matching pair therefore meets in exactly one
bucket, so the result is exact and never doubled, and a heavy user's history
is split into independent (user, bucket) keys that spread over tasks. By
default both sides are shuffled on (user, bucket) and sort-merged, the plan
that holds for two large fact tables; adaptive execution can further split a
skewed (user, bucket) partition. A hash of both leads the join key: ids often
begin alike, and sorting by a number needs no look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import floor_div

# Two fact tables are joined by shuffling both on the join key (see interval_join).
DEFAULT_STRATEGY = "merge"

_HASH = "__hash"
_RIGHT_HASH = "__right_hash"
_BUCKET = "__bucket"
_RIGHT_BUCKET = "__right_bucket"
_RIGHT_KEY = "__right_key"
_SALT = "__salt"
_RIGHT_SALT = "__right_salt"


def _row_salt(df: DataFrame, salt: int) -> Column:
    """One salt in [0, salt) per row, from a hash of the whole row."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt))


def _bucket_range(ts: Column, lower: int, upper: int, width: int) -> Column:
    return F.explode(F.sequence(floor_div(ts + F.lit(lower), width), floor_div(ts + F.lit(upper), width)))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
    how: str = "inner",
    replicate: str = "right",
    bucket_seconds: int | None = None,
    strategy: str | None = DEFAULT_STRATEGY,
    salt: int = 1,
) -> DataFrame:
    """Join rows with equal non-null ``key`` and ``lower <= right_time - left_time <= upper``.

    Both bounds are inclusive and in the units of the time columns (seconds).
    ``how`` is ``inner``, ``left_semi`` or ``left_anti``; semi and anti joins
    always replicate the right side so that each left row is tested once.
    ``replicate`` picks the side whose rows are copied into neighbouring
    buckets: choose the smaller one. ``bucket_seconds`` defaults to the range
    length; smaller buckets split hot keys further at the cost of more copies.
    ``strategy`` is a join hint: ``merge`` (the default) shuffles both sides
    on (key, bucket) and sort-merges them, which spills to disk and which
    adaptive execution can split when one (key, bucket) is skewed; ``None``
    lets Spark choose, e.g. to broadcast a side known to be small.
    ``salt`` > 1 splits every (key, bucket) further: each row of the side that
    is not replicated gets one salt from a hash of the row, and each row of
    the replicated side is copied into every salt, so a pair still meets
    exactly once while one oversized key spreads over ``salt`` tasks.
    The output keeps ``key`` once, then the other columns of both sides.
    """
    if lower > upper:
        raise ValueError(f"empty range [{lower}, {upper}]")
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if how != "inner":
        replicate = "right"
    shared = (set(left.columns) & set(right.columns)) - {key}
    if shared:
        raise ValueError(f"columns {sorted(shared)} appear on both sides; rename them first")
    width = int(bucket_seconds) if bucket_seconds else max(int(upper - lower), 1)

    r = right.withColumnRenamed(key, _RIGHT_KEY)
    if replicate == "right":
        # left_time in [right_time - upper, right_time - lower]
        lft = left.withColumn(_BUCKET, floor_div(left_time, width))
        rgt = r.withColumn(_RIGHT_BUCKET, _bucket_range(F.col(right_time), -upper, -lower, width))
    elif replicate == "left":
        # right_time in [left_time + lower, left_time + upper]
        lft = left.withColumn(_BUCKET, _bucket_range(F.col(left_time), lower, upper, width))
        rgt = r.withColumn(_RIGHT_BUCKET, floor_div(right_time, width))
    else:
        raise ValueError("replicate must be 'left' or 'right'")

    lft = lft.withColumn(_HASH, F.hash(key, _BUCKET))
    rgt = rgt.withColumn(_RIGHT_HASH, F.hash(_RIGHT_KEY, _RIGHT_BUCKET))
    delay = F.col(right_time) - F.col(left_time)
    condition = (
        (F.col(_HASH) == F.col(_RIGHT_HASH))
        & (F.col(key) == F.col(_RIGHT_KEY))
        & (F.col(_BUCKET) == F.col(_RIGHT_BUCKET))
        & (delay >= F.lit(lower))
        & (delay <= F.lit(upper))
    )
    if salt > 1:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt - 1).cast("long")))
        if replicate == "right":
            lft, rgt = lft.withColumn(_SALT, _row_salt(lft, salt)), rgt.withColumn(_RIGHT_SALT, every)
        else:
            lft, rgt = lft.withColumn(_SALT, every), rgt.withColumn(_RIGHT_SALT, _row_salt(rgt, salt))
        condition = condition & (F.col(_SALT) == F.col(_RIGHT_SALT))
    if strategy:
        rgt = rgt.hint(strategy)
    joined = lft.join(rgt, condition, how)
    if how != "inner":
        return joined.drop(_HASH, _BUCKET, _SALT)
    out = [key] + [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
    return joined.select(*out)


def tiled_join(left: DataFrame, right: DataFrame, *, key: str, tile: int = 10_000) -> DataFrame:
    """Every pair of rows with an equal non-null ``key``, with no more than about ``tile`` squared pairs per join key.

    A key with more than ``tile`` rows on a side is salted: each of its rows gets
    one slice of its own side, from a hash of the row, and is copied into all
    slices of the other side. Every pair so meets in exactly one tile. Only
    such keys are counted into the table of slices, at most one per ``tile`` rows.
    Equal rows share a slice. The output keeps ``key`` once, then the other
    columns of both sides, which must have different names.
    """
    known_left, known_right = (df.where(F.col(key).isNotNull()) for df in (left, right))
    slices = lambda df, name: df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias(name)).where(F.col(name) > 1)
    heavy = slices(known_left, _SALT).join(slices(known_right, _RIGHT_SALT), key, "full")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        number = F.pmod(F.xxhash64(*df.columns), F.coalesce(own, F.lit(1))).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        return df.join(heavy, key, "left").select(*df.columns, number.alias(f"{own}_n"), copies.alias(f"{other}_n"))

    pairs = dealt(known_left, _SALT, _RIGHT_SALT).join(dealt(known_right, _RIGHT_SALT, _SALT), [key, f"{_SALT}_n", f"{_RIGHT_SALT}_n"])
    return pairs.drop(f"{_SALT}_n", f"{_RIGHT_SALT}_n")

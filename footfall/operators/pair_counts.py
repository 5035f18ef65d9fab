"""Counting click/visit pairs without materialising them.

The number of same-user pairs grows with the square of a user's activity, so a
heavy user can dominate a job that only needs counts. These operators count
pairs from aggregated per-user and per-second weights instead:

* total pairs per user are clicks(u) * visits(u) (see ``user_pair_load``);
* pairs with ``visitTs - clickTs < x`` are counted by a rank query: for every
  click, the number of the same user's visits strictly before ``clickTs + x``.
  The rank is split into whole earlier hours (a running sum over one row per
  user and hour) plus the earlier seconds of the same hour (a running sum over
  at most 3,600 rows), so no window ever holds more rows than the time span
  allows, however many rows one user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import SECONDS_PER_HOUR, floor_div
from footfall.operators.joins import interval_join


def user_pair_load(clicks: DataFrame, visits: DataFrame) -> DataFrame:
    """Per non-null user with both clicks and visits: click_rows, visit_rows and their product."""
    c = clicks.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.count(F.lit(1)).alias("click_rows"))
    v = visits.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.count(F.lit(1)).alias("visit_rows"))
    return c.join(v, "userId", "inner").withColumn("pairs", F.col("click_rows") * F.col("visit_rows"))


def _pairs_below(clicks: DataFrame, visits: DataFrame, shifts: dict[str, int]) -> DataFrame:
    """One row: for each name -> x in ``shifts``, the count of pairs with ``visitTs - clickTs < x``.

    Every click is a probe at ``clickTs + x`` per shift and every visit a
    target; a probe's count is the number of the same user's targets strictly
    before it. Both logs are dealt out once, by user and hour, and summed there per
    second. A running sum over at most 3,600 rows ranks the seconds of a (user,
    hour); a running sum over one row per user and hour adds the earlier hours.
    """
    names = list(shifts)
    known = F.col("userId").isNotNull()
    points = F.explode(F.array(*[F.struct((F.col("clickTs") + F.lit(x)).alias("t"), F.lit(name).alias("kind")) for name, x in shifts.items()]))
    probes = clicks.where(known).select("userId", points.alias("p")).select("userId", "p.*")
    targets = visits.where(known).select("userId", F.col("visitTs").alias("t"), F.lit("target").alias("kind"))
    per_second = (
        probes.unionByName(targets)
        .withColumn("hour", floor_div("t", SECONDS_PER_HOUR))
        .repartition("userId", "hour")
        .groupBy("userId", "hour", "t")
        .agg(*[F.count_if(F.col("kind") == n).alias(n) for n in (*names, "target")])
    )
    earlier_in_hour = Window.partitionBy("userId", "hour").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_second.withColumn("before", F.coalesce(F.sum("target").over(earlier_in_hour), F.lit(0)))
    hourly = ranked.groupBy("userId", "hour").agg(
        F.sum("target").alias("hour_target"),
        *[F.sum(F.col(n) * F.col("before")).alias(f"{n}__in_hour") for n in names],
        *[F.sum(n).alias(f"{n}__probes") for n in names],
    )
    earlier_hours = Window.partitionBy("userId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.withColumn("hours_before", F.coalesce(F.sum("hour_target").over(earlier_hours), F.lit(0)))
    return hourly.agg(
        *[
            F.coalesce(F.sum(F.col(f"{n}__in_hour") + F.col(f"{n}__probes") * F.col("hours_before")), F.lit(0))
            .cast("long")
            .alias(n)
            for n in names
        ]
    )


def delay_class_counts(clicks: DataFrame, visits: DataFrame, window_seconds: int) -> DataFrame:
    """Three rows (delay_class, pairs): 'negative' (< 0), 'in_window' (0..window), 'late' (> window)."""
    below = _pairs_below(clicks, visits, {"below_zero": 0, "up_to_window": window_seconds + 1})
    every = user_pair_load(clicks, visits).agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("every"))
    counts = below.select(
        F.col("below_zero").alias("negative"),
        (F.col("up_to_window") - F.col("below_zero")).alias("in_window"),
        (every.scalar() - F.col("up_to_window")).alias("late"),
    )
    names = ("negative", "in_window", "late")
    classes = F.array(*[F.struct(F.lit(name).alias("delay_class"), F.col(name).alias("pairs")) for name in names])
    return counts.select(F.explode(classes).alias("c")).select("c.delay_class", "c.pairs")


def store_skew_counts(clicks: DataFrame, visits: DataFrame, skew_seconds: int, window_seconds: int) -> DataFrame:
    """Per store: pairs logged up to ``skew_seconds`` before the click, in-window pairs, and the skew share."""
    click_points = (
        clicks.where(F.col("userId").isNotNull())
        .groupBy("userId", "clickTs")
        .agg(F.count(F.lit(1)).alias("click_n"))
    )
    visit_points = (
        visits.where(F.col("userId").isNotNull())
        .groupBy("userId", "storeId", "visitTs")
        .agg(F.count(F.lit(1)).alias("visit_n"))
    )
    pairs = interval_join(
        click_points,
        visit_points,
        key="userId",
        left_time="clickTs",
        right_time="visitTs",
        lower=-skew_seconds,
        upper=window_seconds,
    )
    weight = F.col("click_n") * F.col("visit_n")
    skewed = F.col("visitTs") < F.col("clickTs")
    per_store = pairs.groupBy("storeId").agg(
        F.sum(F.when(skewed, weight).otherwise(0)).alias("skewed_pairs"),
        F.sum(F.when(~skewed, weight).otherwise(0)).alias("window_pairs"),
    )
    return per_store.withColumn(
        "skew_share", F.col("skewed_pairs") / (F.col("skewed_pairs") + F.col("window_pairs"))
    )

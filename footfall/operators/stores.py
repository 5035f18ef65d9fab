"""Stores by the flow of visitors between them, and hours in which a store is unusually busy or quiet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import hour_start
from footfall.operators.nearest import with_next
from footfall.session import checkpointed

_WEEK = 7 * 24 * 3600


def store_moves(visits: DataFrame) -> DataFrame:
    """How often users go from one store to another next: ``storeId``, ``to`` and ``moves``."""
    seen = visits.where(F.col("userId").isNotNull() & F.col("storeId").isNotNull()).distinct()
    steps = with_next(seen, key="userId", time="visitTs", order=["storeId"])
    elsewhere = steps.where(F.col("next.storeId") != F.col("storeId"))
    return elsewhere.groupBy("storeId", F.col("next.storeId").alias("to")).agg(F.count(F.lit(1)).alias("moves"))


def flow_rank(visits: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Rank stores by where a visitor ends up who follows moves at random and starts anew with a chance of 15 %.

    After a store without onward moves the visitor starts anew too. That part is
    the same for every store, so it is left out of the steps and comes back when
    ranks are scaled to a sum of 1. Steps repeat until no store's rank changes by
    more than ``tolerance``, relative to itself.
    """
    stores = checkpointed(visits.where(F.col("storeId").isNotNull()).select("storeId").distinct())
    moves = checkpointed(store_moves(visits))
    leaving = moves.groupBy("storeId").agg(F.sum("moves").alias("moves_out"))
    coming = moves.groupBy(F.col("to").alias("storeId")).agg(F.sum("moves").alias("moves_in"))
    counted = stores.join(coming, "storeId", "left").join(leaving, "storeId", "left").na.fill(0)
    counted = checkpointed(counted)
    shares = moves.join(leaving, "storeId").select("storeId", "to", (F.col("moves") / F.col("moves_out")).alias("share"))
    shares = checkpointed(shares)
    number = stores.count()
    ranks, scale, change = counted.withColumn("rank", F.lit(1.0 / max(number, 1))), 1.0, 1.0
    while number and change > tolerance:
        before = ranks.select("storeId", F.col("rank").alias("before"))
        new = before.select("storeId", (F.col("before") * scale).alias("rank"))
        for _ in range(4):
            flow = shares.join(new, "storeId").groupBy("to").agg(F.sum(F.col("share") * F.col("rank")).alias("flow"))
            new = stores.join(flow, F.col("storeId") == F.col("to"), "left")
            new = new.select("storeId", (F.lit(1.0 / number) + damping * F.coalesce("flow", F.lit(0.0))).alias("rank"))
        new = checkpointed(new)
        total = new.agg(F.sum("rank")).first()[0]
        ranks = counted.join(new, "storeId").withColumn("rank", F.col("rank") / total)
        onward = F.sum(F.when(F.col("moves_out") > 0, F.col("rank")).otherwise(0.0))
        change, staying = ranks.join(before, "storeId").agg(F.max(F.abs(F.col("rank") / F.col("before") - 1)), onward).first()
        # The size at which a step keeps the sum of all ranks.
        scale = 1 / (1 - damping * staying)
    return ranks.select("storeId", "moves_in", "moves_out", F.col("rank").alias("flow_rank"))


def unusual_hours(visits: DataFrame, limit: float = 3.0) -> DataFrame:
    """Hours in which a store had far more or fewer visits than at other times of that hour of the week.

    Usual is the median over all weeks of the log, hours without visits included;
    the spread is the median distance from it, scaled to a standard deviation and
    at least 1. Hours without visits are not made into rows: a group of equal
    hours, with one entry per week, knows how many it lacks.
    """
    first, last = (r - r % 3600 if r is not None else None for r in visits.agg(F.min("visitTs"), F.max("visitTs")).first())
    if first is None:
        return visits.sparkSession.createDataFrame([], "storeId string, hour_start bigint, visits bigint, usual_visits double, deviation double")
    counts = visits.where(F.col("storeId").isNotNull()).groupBy("storeId", hour_start("visitTs").alias("hour_start")).agg(F.count(F.lit(1)).alias("visits"))
    slot = F.pmod("hour_start", F.lit(_WEEK))
    weeks = counts.groupBy("storeId", slot.alias("slot")).agg(F.collect_list(F.struct("hour_start", "visits")).alias("seen"))
    begin = F.lit(first) + F.pmod(F.col("slot") - F.lit(first), F.lit(_WEEK))
    hours = F.sequence(begin, F.lit(last).cast("long"), F.lit(_WEEK).cast("long"))
    quiet = F.array_except(hours, F.transform("seen", lambda s: s["hour_start"]))
    every = F.concat("seen", F.transform(quiet, lambda h: F.struct(h.alias("hour_start"), F.lit(0).cast("long").alias("visits"))))

    def median(values):
        ordered, size = F.array_sort(values), F.size(values)
        return (F.element_at(ordered, F.floor((size + 1) / 2).cast("int")) + F.element_at(ordered, F.floor(size / 2).cast("int") + 1)) / 2

    usual = weeks.withColumn("seen", every).withColumn("usual_visits", median(F.transform("seen", lambda s: s["visits"].cast("double"))))
    off = median(F.transform("seen", lambda s: F.abs(s["visits"] - F.col("usual_visits"))))
    spread = usual.withColumn("spread", F.greatest(1.4826 * off, F.lit(1.0)))
    rows = spread.select("storeId", "usual_visits", "spread", F.inline("seen"))
    deviation = (F.col("visits") - F.col("usual_visits")) / F.col("spread")
    return rows.where(F.abs(F.col("visits") - F.col("usual_visits")) > limit * F.col("spread")).select(
        "storeId", "hour_start", "visits", "usual_visits", deviation.alias("deviation")
    )

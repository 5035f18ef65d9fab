"""Journeys: a user's ad touches in order, up to a store visit or a long pause.

A touch is a distinct (user, second, chain) click; touches of one second go by the
chain's name. A journey ends with a touch that is followed by a visit before the next
touch, or by no further touch within the window. Touches and visits form one time line
per user, cut into pieces four windows wide, so no task needs a busy user's whole
history. What happens in the window after a piece is copied into it: every touch finds
there what follows it, and both logs are shuffled once. Pieces are sorted by a hash
first, a number, as user ids often begin alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.columns import floor_div
from footfall.operators.attribution import DEFAULT_WINDOW_HOURS, window_seconds


def _in_piece() -> WindowSpec:
    return Window.partitionBy("hash", "userId", "piece").orderBy("time", "is_visit", "chainName")


def touches(clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """One row per touch: userId, piece, time, is_visit (false), chainName, and ``next``, what the user does next.

    ``next`` has a time, is_visit and chainName, and is null or any later event if nothing follows
    within the window. ``converts`` says whether a visit follows first, ``ends`` whether the journey ends here.
    """
    window = window_seconds(max_hours)
    width = 4 * max(window, 1)
    chains = campaigns.where(F.col("chainName").isNotNull()).select("campaignId", "chainName").distinct()
    touched = clicks.join(chains, "campaignId").select("userId", F.col("clickTs").alias("time"), F.lit(False).alias("is_visit"), "chainName")
    visited = visits.select("userId", F.col("visitTs").alias("time"), F.lit(True).alias("is_visit"), F.lit(None).cast("string").alias("chainName"))
    events = touched.unionByName(visited).where(F.col("userId").isNotNull())
    pieces = F.explode(F.sequence(floor_div(F.col("time") - window, width), floor_div("time", width)))
    event = F.struct("time", "is_visit", "chainName")
    followed = events.withColumn("piece", pieces).withColumn("hash", F.hash("userId", "piece")).withColumn("next", F.lead(event).over(_in_piece()))
    # Of repeated touches the last one stays: what follows it is another event.
    own = followed.where(~F.col("is_visit") & (F.col("piece") == floor_div("time", width)) & ~F.col("next").eqNullSafe(event))
    soon = F.coalesce(F.col("next.time") - F.col("time") <= window, F.lit(False))
    comes = F.coalesce("next.is_visit", F.lit(False))
    return own.withColumn("converts", soon & comes).withColumn("ends", ~soon | comes)


def conversion_paths(
    clicks: DataFrame, visits: DataFrame, campaigns: DataFrame, max_hours: float = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """One row per distinct path of chains: path, journeys with it, and conversions, those that end in a visit."""
    before = lambda window, ends: F.coalesce(F.sum(F.col(ends).cast("int")).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = touches(clicks, visits, campaigns, max_hours).withColumn("part", before(_in_piece(), "ends"))
    parts = numbered.groupBy("userId", "piece", "part").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("time", "chainName"))), lambda t: t["chainName"]).alias("chains"),
        F.max("converts").alias("converts"),
        F.max("ends").alias("ends"),
    )
    # Only the first part of a piece and one without an end can belong to a longer journey.
    inside = F.when((F.col("part") > 0) & F.col("ends"), F.col("piece"))
    in_order = Window.partitionBy("userId", "inside").orderBy("piece", "part")
    joined = parts.withColumn("inside", inside).withColumn("journey", before(in_order, "ends"))
    journeys = joined.groupBy("userId", "inside", "journey").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece", "part", "chains"))), lambda p: p["chains"])).alias("path"),
        F.max("converts").alias("converted"),
    )
    return journeys.groupBy("path").agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if("converted").alias("conversions")
    )


def _state(kind: str, chain: Column | None = None) -> Column:
    return F.struct(F.lit(kind).alias("kind"), (F.lit("") if chain is None else chain).alias("chain"))


def _step(a: Column, b: Column, n: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"), n.cast("long").alias("n"))


def journey_steps(touched: DataFrame) -> DataFrame:
    """How often journeys go from one state to the next: a, b and n, counted from ``touches`` without building paths.

    A state is the start, a chain, a visit or the lack of one. A touch begins a journey unless
    the one before goes on to it, so each such touch takes one start back.
    """
    following = _state("chain", F.col("next.chainName"))
    ended = F.when(F.col("converts"), _state("won")).otherwise(_state("lost"))
    # Counted per chain and what follows first: few rows, which then become steps.
    after = F.when(F.col("ends"), ended).otherwise(following)
    counts = touched.groupBy(F.col("chainName"), after["kind"].alias("kind"), after["chain"].alias("chain")).agg(F.count(F.lit(1)).alias("n"))
    here, there, n = _state("chain", F.col("chainName")), F.struct("kind", "chain"), F.col("n")
    taken_back = F.when(F.col("kind") == "chain", -n).otherwise(0)
    steps = F.array(_step(_state("start"), here, n), _step(here, there, n), _step(_state("start"), there, taken_back))
    return _counted(counts.select(F.explode(steps).alias("s")))


def _counted(steps: DataFrame) -> DataFrame:
    return steps.groupBy("s.a", "s.b").agg(F.sum("s.n").alias("n")).where("n > 0")


def path_steps(paths: DataFrame) -> DataFrame:
    """The steps of ``journey_steps``, counted from the result of ``conversion_paths``."""
    chains = F.transform("path", lambda c: _state("chain", c))
    last = F.element_at(chains, -1)
    steps = F.concat(
        F.zip_with(
            F.concat(F.array(_state("start")), F.slice(chains, 1, F.size("path") - 1)), chains, lambda a, b: _step(a, b, F.col("journeys"))
        ),
        F.array(
            _step(last, _state("won"), F.col("conversions")), _step(last, _state("lost"), F.col("journeys") - F.col("conversions"))
        ),
    )
    return _counted(paths.select(F.explode(steps).alias("s")))


def markov_credit(steps: DataFrame) -> DataFrame:
    """Credit each chain with the conversions lost if every step into it led nowhere.

    ``steps`` is the result of ``journey_steps`` or ``path_steps``. The driver gets one
    row per pair of chains that follow each other, a number set by the campaign dimension
    and not by the logs, and solves one linear system per chain. Returns chainName,
    removal_effect (0 to 1) and credited_conversions, which add up to the converted journeys.
    """
    counts = steps.collect()
    schema = "chainName string, removal_effect double, credited_conversions double"
    names = sorted({r["a"]["chain"] for r in counts if r["a"]["kind"] == "chain"})
    if not names:
        return steps.sparkSession.createDataFrame([], schema)
    at = {("start", ""): 0} | {("chain", name): i for i, name in enumerate(names, 1)}
    moves, wins = np.zeros((len(at), len(at))), np.zeros(len(at))
    leaving = np.zeros(len(at))
    for a, b, n in counts:
        leaving[at[tuple(a)]] += n
        if b["kind"] == "chain":
            moves[at[tuple(a)], at[tuple(b)]] += n
        elif b["kind"] == "won":
            wins[at[tuple(a)]] += n
    converted = int(wins.sum())
    moves, wins = moves / leaving[:, None], wins / leaving

    def reaches_visit(removed: int | None = None) -> float:
        kept = moves.copy()
        if removed is not None:
            kept[:, removed] = 0
        return float(np.linalg.solve(np.eye(len(at)) - kept, wins)[0])

    effects = np.zeros(len(names))
    if converted:
        whole = reaches_visit()
        effects = np.array([1 - reaches_visit(i) / whole for i in range(1, len(at))]).clip(0, 1)
    total = effects.sum()
    rows = [(name, float(e), float(e / total * converted) if total else 0.0) for name, e in zip(names, effects)]
    return steps.sparkSession.createDataFrame(rows, schema)

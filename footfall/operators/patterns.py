"""What users do together or one after another: sets and sequences that many share."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import utc_date, week_start
from footfall.session import checkpointed

# Baskets for each of the tasks that grow search trees, so that a tree stays as small in a longer log.
BASKETS_PER_TREE = 50_000


def stores_together(visits: DataFrame, least_baskets: int = 5, least_per_100k: int = 2) -> DataFrame:
    """Sets of two or more stores that users visit in one week: ``stores``, ``baskets`` and ``lift``.

    A basket holds the stores one user visits in one week from Monday, UTC. A set
    counts if at least ``least_baskets`` baskets and ``least_per_100k`` in 100,000
    hold all of it. ``lift`` compares their share with what it would be if every
    store were visited independently of the others.
    """
    known = visits.where(F.col("userId").isNotNull() & F.col("storeId").isNotNull())
    week = week_start(utc_date("visitTs"))
    baskets = checkpointed(known.groupBy("userId", week.alias("week")).agg(F.collect_set("storeId").alias("items")).select("items"))
    total = baskets.count()
    empty = "stores array<string>, baskets bigint, lift double"
    least = max(least_baskets, -(-total * least_per_100k // 100_000))
    if total < least:
        return visits.sparkSession.createDataFrame([], empty)
    # Half a basket less, so that no rounding of the share asks for one too many.
    trees = max(baskets.rdd.getNumPartitions(), -(-total // BASKETS_PER_TREE))
    found = checkpointed(FPGrowth(minSupport=(least - 0.5) / total, numPartitions=trees).fit(baskets).freqItemsets)
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("stores"), F.col("freq").alias("baskets"))
    # Every store of such a set is a frequent set of its own.
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("store"), (F.col("freq") / total).alias("share"))
    expected = (
        sets.select("stores", F.explode("stores").alias("store"))
        .join(single, "store")
        .groupBy("stores")
        .agg(F.product("share").alias("expected"))
    )
    return sets.join(expected, "stores").select("stores", "baskets", (F.col("baskets") / total / F.col("expected")).alias("lift"))


def _needed(most: int):
    """Per user, the touches that a sequence of up to ``most`` chains can need, in order.

    Looked for from the left, a sequence always takes the first chain that fits. A
    touch at which no sequence of up to ``most`` chains can end in this way is left
    out, so a history of any length becomes a short one that holds the same sequences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((u, c) for batch in batches for u, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        out = []
        for _, touches in groupby(rows, lambda r: r[0]):
            # For each chain, the length of the shortest sequence that its next touch can end.
            ends: dict[str, int] = {}
            kept = []
            for _, chain in touches:
                length = ends.get(chain, 1)
                if length <= most:
                    kept.append([chain])
                    ends = {c: min(n, length + 1) for c, n in ends.items()}
                    ends[chain] = length + 1
            out.append(kept)
            if len(out) == 1024:
                yield pa.RecordBatch.from_arrays([pa.array(out, kind)], ["sequence"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, kind)], ["sequence"])

    kind = pa.list_(pa.list_(pa.string()))
    return run


def chain_sequences(clicks: DataFrame, campaigns: DataFrame, least_percent: int = 10) -> DataFrame:
    """Sequences of two or more chains whose ads many users click in that order: ``sequence``, ``users``, ``user_share``.

    A touch is a distinct (user, second, chain) click; touches of one second go by
    the chain's name. Other touches may lie between those of a sequence. It counts
    if at least ``least_percent`` of all users with a touch follow it.
    """
    chains = campaigns.where(F.col("chainName").isNotNull()).select("campaignId", "chainName").distinct()
    touches = clicks.where(F.col("userId").isNotNull()).join(chains, "campaignId").select("userId", "clickTs", "chainName").distinct()
    per_user = touches.groupBy("userId").agg(F.count(F.lit(1)).alias("touches"))
    # One row per different number of touches, few even for very busy users.
    users = sorted(((r["touches"], r["n"]) for r in per_user.groupBy("touches").agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    total = sum(n for _, n in users)
    least, most, busier = -(-total * least_percent // 100), 0, 0
    for count, n in users:
        busier += n
        if busier >= least:
            # No longer sequence can have enough users.
            most = count
            break
    if most < 2:
        return clicks.sparkSession.createDataFrame([], "sequence array<string>, users bigint, user_share double")
    in_order = touches.repartition("userId").sortWithinPartitions("userId", "clickTs", "chainName").select("userId", "chainName")
    histories = checkpointed(in_order.mapInArrow(_needed(most), "sequence array<array<string>>"))
    found = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=most).findFrequentSequentialPatterns(histories)
    long = found.where(F.size("sequence") > 1)
    return long.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("users"), (F.col("freq") / total).alias("user_share"))

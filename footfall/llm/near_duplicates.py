"""Groups of documents with nearly the same text.

Two texts count as near-duplicates when the multisets of their runs of five
words overlap by 0.8 or more (weighted Jaccard similarity). Candidates come from
BagMinHash signatures: every run of words starts Poisson processes over its
discretised weight, the earliest points fill the signature, and two signatures
agree in a place with a probability equal to the weighted similarity. Texts that
agree in a band of places are compared exactly.

Equal texts are folded into one node first. A bucket of texts is not compared
all with all: every text of a bucket is compared with one hub, then with a few
others, which joins most copies at a cost that grows with the bucket's size.

Buckets that still hold several groups are settled exactly. Their texts' runs of
words are put in one order, the rarest first. Two texts that overlap by 0.8 must
share a run near the start of both, so only texts that do are compared. Pages on
a common template share only runs that many texts have, which come last, and so
thousands of them meet in few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.graph import components, saved, written
from footfall.llm.text_hash import mix, run_hashes, word_hashes

PLACES = 64
BAND = 4
WORDS = 5
HUBS = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``words`` words with their counts; a shorter text is one run."""
    hashes = word_hashes(text)
    return np.unique(run_hashes(hashes, min(words, max(len(hashes), 1))), return_counts=True)


def signature(items: np.ndarray, counts: np.ndarray, places: int = PLACES) -> np.ndarray:
    """BagMinHash of a non-empty multiset; ``places`` must be a power of two.

    The weights of an item are cut into the levels (0, 1], (1, 2], (2, 4], ...
    Each level below the item's count runs a Poisson process whose rate is the
    level's width, and points above the count are left out. The same item in
    another document runs the same processes, so shared weight gives shared points.
    """
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1)
    seed, most = mix(items[item] + level.astype(np.uint64) * _STEP), counts[item]
    best, time, done = np.full(places, np.inf), np.zeros(len(item)), 0
    while len(seed):
        steps = max(1, 7 * places // len(seed))
        point = mix(seed[:, None] + np.arange(done + 1, done + steps + 1, dtype=np.uint64) * _STEP)
        gaps = -np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[:, None]
        gaps[:, 0] += time
        at = np.cumsum(gaps, axis=1)
        where = mix(point + _STEP)
        height = low[:, None] + (((where >> np.uint64(32)) * width[:, None].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        counted = (height < most[:, None]) & (at < best.max())
        np.minimum.at(best, (where[counted] & np.uint64(places - 1)).astype(np.int64), at[counted])
        time, done = at[:, -1], done + steps
        on = time < best.max()
        seed, most, low, width, time = seed[on], most[on], low[on], width[on], time[on]
    return mix(best.view(np.uint64))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets as ``shingles`` gives them."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    total = int(a[1].sum() + b[1].sum()) - shared
    return shared / total if total else 0.0


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = np.arange(PLACES // BAND, dtype=np.uint64) * _STEP
    for batch in batches:
        nodes, runs, bands = [], [], []
        for node, text in zip(batch.column(0), batch.column(1)):
            items, counts = shingles(text.as_py())
            if len(items):
                nodes.append(node)
                runs.append(int(counts.sum()))
                bands.append(run_of_bands(signature(items, counts), order))
        flat = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
        ends = np.arange(len(bands) + 1, dtype=np.int32) * len(order)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
        columns = [pa.array([n.as_py() for n in nodes], pa.binary()), pa.array(runs, pa.int64()), lists]
        yield pa.RecordBatch.from_arrays(columns, ["node", "runs", "bands"])


def run_of_bands(places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """One hash for each band of ``BAND`` places; ``order`` tells equal bands at other positions apart."""
    total = order.copy()
    for column in places.reshape(-1, BAND).T:
        total = mix(total + column)
    return total


def _compared(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, known = None, None
        for batch in batches:
            keep = []
            for node, text, other, other_text in zip(*(batch.column(i) for i in range(4))):
                if hub != (key := other.as_py()):
                    hub, known = key, shingles(other_text.as_py())
                keep.append(similarity(shingles(text.as_py()), known) >= least)
            yield batch.select([0, 2]).filter(pa.array(keep, pa.bool_()))

    return run


def _near_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The rows of ``pairs`` (``node, hub``) whose texts overlap by ``least`` or more."""
    both = pairs.join(texts, "node").join(texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
    return written(both.select("node", "text", "hub", "hub_text").mapInArrow(_compared(least), "node binary, hub binary"))


def _with_parts(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``entries`` with ``part``, the group a text belongs to so far."""
    if groups is None:
        return entries.withColumn("part", F.col("node"))
    return entries.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of words; the second, third, ... of equal runs in a text are runs of their own."""
    for batch in batches:
        for node, text in zip(batch.column(0), batch.column(1)):
            items, counts = shingles(text.as_py())
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            run = mix(np.repeat(items, counts) + nth.astype(np.uint64) * _STEP).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([node.as_py()] * len(run), pa.binary()), pa.array(run)], ["node", "run"])


def _possible_pairs(unsettled: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``node, hub``: every pair in ``unsettled`` (``node, part, runs``) of different parts that can overlap by ``least``.

    With the runs of all texts in one order, texts share at most what follows
    their first common run. That rules out every pair that is not given here.
    """
    runs = texts.join(unsettled.select("node"), "node").select("node", "text").mapInArrow(_all_runs, "node binary, run bigint")
    runs = written(runs)
    shared = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    ordered = runs.join(shared, "run").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("ordered"))
    # Runs that no other text has come before all others.
    places = ordered.join(unsettled, "node").select("node", "part", "runs", F.size("ordered").alias("n"), F.posexplode("ordered").alias("place", "o"))
    places = places.select("node", "part", "runs", F.col("o.run").alias("run"), (F.col("n") - F.col("place")).alias("rest"))
    places = written(places.where(F.col("rest") >= F.col("runs") * least - 1e-6))
    # A run's largest part meets the others but not itself.
    parts = places.groupBy("run", "part").agg(F.count("*").alias("n")).groupBy("run")
    parts = parts.agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    longer = written(places.join(parts, "run").select("run", "node", "part", "runs", "rest", (F.col("part") == F.col("largest")).alias("main")))
    # The shorter text of a pair must share more of itself, so fewer of its runs can be the first common one.
    share = least / (1 + least)
    shorter = longer.where(F.col("rest") >= F.col("runs") * (2 * share) - 1e-6)
    enough = (F.col("a.runs") + F.col("b.runs")) * share - 1e-6
    meet = (F.col("a.run") == F.col("b.run")) & (F.col("a.part") != F.col("b.part")) & (F.col("a.runs") <= F.col("b.runs"))
    meet = meet & (F.least("a.rest", "b.rest") >= enough)
    met = shorter.where("NOT main").alias("a").join(longer.alias("b"), meet).select("a.node", F.col("b.node").alias("hub"))
    rest = shorter.where("main").alias("a").join(longer.where("NOT main").alias("b"), meet).select("a.node", F.col("b.node").alias("hub"))
    return met.union(rest).select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).distinct()


def _linked_texts(rows: DataFrame, least: float) -> DataFrame:
    """``node, component`` of every text of ``rows`` (``node, text``) that has a near-duplicate with another text."""
    signed = rows.where("node IS NOT NULL").mapInArrow(_bands, "node binary, runs bigint, bands array<bigint>")
    signed = saved(signed.groupBy("node").agg(F.first("runs").alias("runs"), F.first("bands").alias("bands")))
    entries = signed.select("node", "runs", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    entries = saved(entries.join(shared, "bucket"))
    texts = saved(rows.join(entries.select("node").distinct(), "node").groupBy("node").agg(F.first("text").alias("text")))

    links, groups = None, None
    for turn in range(2):
        members = _with_parts(entries, groups)
        parts = members.groupBy("bucket", "part").agg(F.count("*").alias("n")).groupBy("bucket")
        parts = parts.agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
        order = F.xxhash64("node", F.lit(turn))
        hub = F.struct(order.alias("order"), F.col("node").alias("hub"), F.col("part").alias("hub_part"), F.col("runs").alias("hub_runs"))
        hubs = members.groupBy("bucket", F.pmod(order, F.lit(HUBS if turn else 1)).alias("slot")).agg(F.min(hub).alias("h"))
        hubs = hubs.join(parts, "bucket").select("bucket", "h.hub", "h.hub_part", "h.hub_runs", "largest")
        # Texts share at most the shorter one's runs of words, so very different lengths rule a pair out.
        near = F.least("runs", "hub_runs") / F.greatest("runs", "hub_runs") >= least
        pairs = members.join(hubs, "bucket").where("part != hub_part").where(near)
        if turn:
            # Most hubs are in a bucket's largest group. The others come to it; it need not come to them as well.
            pairs = pairs.where("part != largest")
        found = _near_pairs(pairs.select("node", "hub").distinct(), texts, least)
        links = found if links is None else links.union(found)
        groups = written(components(links, "node", "hub"))

    members = _with_parts(entries, groups)
    # The first hub has settled buckets of two.
    several = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("part").alias("first"), F.max("part").alias("last"))
    several = several.where("n > 2 AND first != last").select("bucket")
    unsettled = written(members.join(several, "bucket").select("node", "part", "runs").distinct())
    found = _near_pairs(_possible_pairs(unsettled, texts, least), texts, least)
    return groups if found.isEmpty() else written(components(links.union(found), "node", "hub"))


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8
) -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` and ``class_texts``.

    ``class_id`` is the smallest id among documents joined by equal texts or by
    chains of near-duplicates, and ``class_texts`` the number of different texts
    in the class. A null text is a class of its own. Empty texts and others
    without a word are only ever equal, not near. Repeated rows stay repeated,
    documents with a null id share the class of their text, and other columns are
    not looked at.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(F.col(text_col))).alias("node"), F.col(text_col).alias("text"))
    groups = _linked_texts(rows.select("node", "text"), least)
    per_text = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("least_id")).join(groups, "node", "left")
    per_text = per_text.select("node", "least_id", F.coalesce("component", "node").alias("part"))
    classes = per_text.groupBy("part").agg(F.min("least_id").alias("class_id"), F.count("*").alias("class_texts"))
    out = rows.select("id", "node").join(per_text.join(classes, "part").select("node", "class_id", "class_texts"), "node", "left")
    own = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id"))
    return out.select(F.col("id").alias(id_col), own.alias("class_id"), F.coalesce("class_texts", F.lit(1)).alias("class_texts"))


def keep_one_per_class(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row of every class of near-duplicates in ``doc_id, text``, unchanged and with all its columns.

    Of a class the text that comes first by digest stays, in its row with the
    smallest id. Rows with a null text all stay.
    """
    rows = docs.select(F.unhex(F.md5("text")).alias("node"), F.struct("*").alias("row"))
    groups = _linked_texts(rows.select("node", "row.text"), least)
    first = groups.groupBy("component").agg(F.min("node").alias("stays"))
    leaving = groups.join(first, "component").where("node != stays").select("node")
    copies = Window.partitionBy("node").orderBy("row.doc_id", F.xxhash64("row"))
    one = rows.where("node IS NOT NULL").withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    kept = one.join(leaving, "node", "left_anti").select("row").union(rows.where("node IS NULL").select("row"))
    return kept.select("row.*")

"""Near-duplicate embeddings: every pair whose cosine is at least a threshold.

Unit vectors are rounded to eight bits, and blocks of them are multiplied as
matrices. The rounding error of each vector is known, so each product comes with
a bound on how far it is from the cosine. Pairs surely above or below the
threshold are settled by that; only the rest is computed again in double precision.

Equal vectors are folded into one first. Vectors are grouped around pivots, and
two groups meet only if the angles allow a pair above the threshold. A pair of
blocks reports counts and a few links that join the same vectors as all its
links would, so output grows with the vectors, not with their pairs.

Every vector is sent once for each block that its own block meets. Blocks are as large
as a task can hold, and no smaller than their number needs, to keep these copies few.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.graph import components, saved

_TILE = 1024
# Bytes and least rows of a block, and how many blocks there are before they grow.
_BLOCK_BYTES = 32 << 20
_LEAST_BLOCK = 2048
_BLOCKS = 24


def _digests(size: int):
    """Vectors as bytes, filled up with zeros to one length, and their digests; null where a vector links with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, packed = [], []
            for x in batch.column(1):
                v = np.array(x.as_py() or [], np.float64)
                fine = len(v) and np.isfinite(v).all() and v.any()
                packed.append(np.pad(v, (0, size - len(v))).tobytes() if fine else None)
                nodes.append(hashlib.blake2b(packed[-1], digest_size=16).digest() if fine else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.binary()), pa.array(packed, pa.binary())], ["id", "node", "vector"])

    return run


def _units(packed: list[bytes]) -> np.ndarray:
    v = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.sqrt((v**2).sum(1, keepdims=True))


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors in steps of 1/127 of their largest component; the steps; the length of each rounding error.

    The whole steps fit eight bits. They are kept as floats, in which matrix
    products of whole numbers are fast and, below 2**24, exact.
    """
    step = np.abs(units).max(1) / 127
    whole = np.rint(units / step[:, None])
    error = np.sqrt(((units - whole * step[:, None]) ** 2).sum(1))
    return whole.astype(np.int8).astype(np.float32), step, error


def linked(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors in double precision) have a cosine of at least ``least``."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    near = (qa @ qb.T) * sa[:, None] * sb[None, :]
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|; the last term covers the rounding of single precision.
    bound = ea[:, None] + (1 + ea[:, None]) * eb[None, :] + 1e-9 + a.shape[1] * 2.0**-24 * (a.shape[1] > 1000)
    sure = near - bound >= least
    i, j = np.nonzero((near + bound >= least) & ~sure)
    for at in range(0, len(i), 1 << 15):
        x, y = i[at : at + (1 << 15)], j[at : at + (1 << 15)]
        sure[x, y] = (a[x] * b[y]).sum(1) >= least
    return sure


def _joined(link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a link matrix, the first row its component holds (rows without links: themselves)."""
    rows, big = np.arange(len(link)), len(link)
    i, j = np.nonzero(link)
    while True:
        columns = np.full(link.shape[1], big)
        np.minimum.at(columns, j, rows[i])
        new = rows.copy()
        np.minimum.at(new, i, columns[j])
        if (new == rows).all():
            return rows, columns
        rows = new


def _compare(least: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        same = bool(group["own"].iloc[0])
        sides = [group] * 2 if same else [group[group["side"] == k] for k in (0, 1)]
        (nodes_a, copies_a, a), (nodes_b, copies_b, b) = ((g["node"].to_numpy(), g["copies"].to_numpy(), _units(list(g["vector"])) if len(g) else None) for g in sides)
        out = []
        for x in range(0, len(nodes_a), _TILE):
            for y in range(x if same else 0, len(nodes_b), _TILE):
                link = linked(a[x : x + _TILE], b[y : y + _TILE], least)
                square = same and x == y
                if square:
                    np.fill_diagonal(link, False)
                if not link.any():
                    continue
                rows, columns = _joined(link)
                na, nb = nodes_a[x : x + _TILE], nodes_b[y : y + _TILE]
                for hit, names, first, count in (
                    (link.any(1), na, rows, link @ copies_b[y : y + _TILE]),
                    # On the diagonal both sides are the same vectors: their links are counted once.
                    (link.any(0), nb, columns, copies_a[x : x + _TILE] @ link * (not square)),
                ):
                    out.append(pd.DataFrame({"node": names[hit], "links": count[hit], "to": na[first[hit]]}))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "links": np.zeros(0, np.int64), "to": []})

    return run


def _pivots(vectors: DataFrame, most: int) -> np.ndarray | None:
    """Up to ``most`` unit vectors, those with the smallest digests."""
    rows = vectors.select("node", "vector").orderBy("node").limit(most).collect()
    return _units([bytes(r.vector) for r in rows]) if rows else None


def link_embeddings(
    embeddings: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", pivots: int = 64, block: int | None = None
) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the row that has it. Null,
    empty and zero vectors and those with null or non-finite components link with
    nothing. Shorter vectors count as if they ended in zeros. Repeated rows are copies
    that link with each other; other columns are not looked at. Vectors are compared in
    blocks of ``block``, by default as many as suit their number and length.
    """
    kind = embeddings.schema[id_col].dataType.simpleString()
    size = embeddings.agg(F.max(F.size(vector_col))).first()[0] or 0
    rows = embeddings.select(id_col, F.col(vector_col).cast("array<double>")).mapInArrow(_digests(size), f"id {kind}, node binary, vector binary")
    vectors = saved(rows.where("node IS NOT NULL").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least_id")))
    number = vectors.count()
    block = block or max(1, min(max(_LEAST_BLOCK, number // _BLOCKS), _BLOCK_BYTES // max(8 * size, 1)))
    centres = _pivots(vectors, min(pivots, math.ceil(number / block)))
    if centres is None:
        return embeddings.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = _units([x.as_py() for x in batch.column("vector")]) @ centres.T if len(batch) else np.zeros((0, 1))
            angle = np.arccos(np.clip(cosines.max(1), -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cosines.argmax(1).astype(np.int32)), pa.array(angle)], [*batch.schema.names, "pivot", "angle"])

    placed = saved(vectors.mapInArrow(near, "node binary, vector binary, copies bigint, least_id " + kind + ", pivot int, angle double"))
    # One row per pivot, ``pivots`` at most.
    groups = {r["pivot"]: (r["angle"], math.ceil(r["n"] / block)) for r in placed.groupBy("pivot").agg(F.max("angle").alias("angle"), F.count("*").alias("n")).collect()}
    between = np.arccos(np.clip(centres @ centres.T, -1, 1))
    reach = math.acos(least) + 1e-6
    meets = {p: [q for q in groups if between[p, q] <= groups[p][0] + groups[q][0] + reach] for p in groups}

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every pair of blocks that its block is in."""
        for batch in batches:
            at, keys, sides, own = [], [], [], []
            for i, (node, pivot) in enumerate(zip(batch.column("node").to_pylist(), batch.column("pivot").to_pylist())):
                mine = (pivot, int.from_bytes(node[:7], "big") % groups[pivot][1])
                for other in ((q, k) for q in meets[pivot] for k in range(groups[q][1])):
                    low, high = min(mine, other), max(mine, other)
                    at.append(i)
                    keys.append(f"{low[0]}.{low[1]}-{high[0]}.{high[1]}")
                    sides.append(int(mine == high))
                    own.append(mine == other)
            columns = [batch.column(c).take(pa.array(at, pa.int64())) for c in ("node", "vector", "copies")]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(sides, pa.int32()), pa.array(own, pa.bool_()), *columns], ["pair", "side", "own", "node", "vector", "copies"])

    pairs = placed.mapInArrow(dealt, "pair string, side int, own boolean, node binary, vector binary, copies bigint")
    links = saved(pairs.groupBy("pair").applyInPandas(_compare(least), "node binary, links bigint, to binary"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    parts = components(links, "node", "to")
    named = vectors.select("node", "copies", "least_id").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    named = named.join(named.groupBy("part").agg(F.min("least_id").alias("component_id")), "part").join(counts, "node", "left")
    named = named.select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    out = rows.select("id", "node").join(named, "node", "left")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))

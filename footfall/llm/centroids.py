"""Clustering of embeddings around centroids, exactly as by comparing every vector with every centroid.

Components are scaled and rounded down to whole numbers, so that distances, ties and
means are exact whatever the order of rows and tasks.

Each vector is compared with all centroids once. It then keeps its cluster and its
distance to the second nearest centroid. When centroids move, that distance may shrink,
at most by the length of the longest move. It mostly shrinks by far less, because all
vectors of a cluster lie in a sphere around its old centroid. For a move from a to b,
the vectors that come nearer by k or more lie inside a branch of a hyperbola with foci
a and b, and so inside the cone of its asymptotes: seen from the middle of the move, a
vector at an angle of t to it comes nearer by the move's length times cos t at most. The
point of the sphere with the smallest such angle lies in the plane of a, b and the
sphere's centre. A vector still nearer to its own centroid than that bound allows any
other to be stays where it is; only the rest are compared with all centroids again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.graph import saved

# Largest whole component: squared distances of thousands of components still fit 64 bits.
_MOST = 1 << 24
_PARTS = pa.schema([("cluster", pa.int32()), *[(c, pa.int64()) for c in ("n", "scanned", "inertia", "far")], ("total", pa.list_(pa.int64()))])
_STATE = "vector array<int>, cluster int, distance bigint, second double, scanned boolean"


@dataclass
class Clusters:
    """``vectors`` has the id, ``cluster`` and squared ``distance`` of each; the rest is by cluster."""

    vectors: DataFrame
    centroids: np.ndarray
    inertia: list[int]
    scanned: list[int]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers, by fast floating-point products where these are exact."""
    exact = max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * a.shape[1] < 2**53
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a @ b.T


def compared(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first of several), squared distance to it, and distance to the second nearest."""
    squares = (x**2).sum(1)[:, None] - 2 * _product(x, centroids) + (centroids**2).sum(1)
    nearest, rows = squares.argmin(1), np.arange(len(x))
    least = squares[rows, nearest]
    squares[rows, nearest] = np.iinfo(np.int64).max
    return nearest, least, np.sqrt(squares.min(1).astype(float))


def closer_by(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For every cluster, how much nearer any other centroid's move can bring it to one of the cluster's vectors."""
    old, new = old.astype(float), new.astype(float)
    moves = new - old
    lengths = np.sqrt((moves**2).sum(1))
    # From the middle of each move (second axis) to each sphere's centre (first axis).
    away = old[:, None] - (old + new)[None] / 2
    distance = np.sqrt((away**2).sum(2))
    with np.errstate(all="ignore"):
        angle = np.arccos(np.clip((away * moves).sum(2) / (distance * lengths), -1, 1))
        nearest = np.maximum(angle - np.arcsin(np.clip(radii[:, None] / distance, 0, 1)), 0)
        bound = np.where(radii[:, None] < distance, np.maximum(lengths * np.cos(nearest), 0), lengths)
    bound = np.where(lengths > 0, bound, 0)
    np.fill_diagonal(bound, 0)
    return bound.max(1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of lists of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _placed(centroids: np.ndarray, since: tuple[np.ndarray, np.ndarray] | None = None):
    """Puts vectors to their nearest centroids. With the centroids and radii they were compared with, only where these leave a doubt."""
    drop = closer_by(since[0], centroids, since[1]) if since else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"))
            if drop is None:
                doubt = np.ones(len(x), bool)
                cluster, distance, second = np.zeros(len(x), int), np.zeros(len(x), np.int64), np.zeros(len(x))
            else:
                cluster = batch.column("cluster").to_numpy()
                distance = ((x - centroids[cluster]) ** 2).sum(1)
                second = batch.column("second").to_numpy() - drop[cluster]
                # The margin is far above the rounding of the bound.
                doubt = np.sqrt(distance.astype(float)) >= second * (1 - 1e-9) - 1e-3
                cluster = cluster.copy()
            if doubt.any():
                cluster[doubt], distance[doubt], second[doubt] = compared(x[doubt], centroids)
            arrays = [batch.column("id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(second), pa.array(doubt)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "vector", "cluster", "distance", "second", "scanned"])

    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per cluster that a task has seen."""
    found: dict[int, list] = {}
    for batch in batches:
        cluster, distance, scanned = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "distance", "scanned"))
        x = _matrix(batch.column("vector")) if batch.num_rows else None
        for k in np.unique(cluster).tolist():
            own = cluster == k
            new = [int(own.sum()), int(scanned[own].sum()), sum(distance[own].tolist()), int(distance[own].max()), x[own].sum(0)]
            old = found.get(k)
            found[k] = [*(a + b for a, b in zip(old[:3], new)), max(old[3], new[3]), old[4] + new[4]] if old else new
    if found:
        rows = [dict(zip(_PARTS.names, (k, *v[:4], v[4].tolist()))) for k, v in found.items()]
        yield pa.RecordBatch.from_pylist(rows, _PARTS)


def _summed(vectors: DataFrame, size: int) -> dict[int, dict]:
    """Rows, rows compared with all, inertia, largest squared distance and component sums; one row per cluster."""
    parts = vectors.select("vector", "cluster", "distance", "scanned").mapInArrow(_sums, "cluster int, n bigint, scanned bigint, inertia bigint, far bigint, total array<bigint>")
    whole = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    totals = F.array(*[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(size)])
    rows = parts.groupBy("cluster").agg(*[whole(c).alias(c) for c in ("n", "scanned", "inertia")], F.max("far").alias("far"), totals.alias("total")).collect()
    return {r["cluster"]: {c: r[c] if c == "total" else int(r[c]) for c in ("n", "scanned", "inertia", "far", "total")} for r in rows}


def cluster_embeddings(
    embeddings: DataFrame, first: Column, clusters: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> Clusters:
    """Cluster the vectors that have exactly ``size`` components, none of them null or non-finite.

    Centroids start as the ``clusters`` vectors for which ``first``, an expression over
    the columns, is smallest (ties: the smaller vector), or as all vectors if there are
    fewer. In each of the ``rounds``, every vector goes to its nearest centroid (ties: the
    smaller number) and each centroid moves to the mean of its vectors, rounded down; one
    without vectors stays. Then vectors are placed once more.

    Components are multiplied by ``scale`` and rounded down; beyond 2**24 either way they
    count as 2**24. Repeated rows count each time; other columns are not looked at. Without
    any such vector the result has no rows and no centroids.
    """
    kind = embeddings.schema[id_col].dataType.simpleString()
    x = F.col("x")
    fine = (F.size("x") == size) & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.greatest(F.least(F.floor(v * scale), F.lit(_MOST)), F.lit(-_MOST)).cast("int"))
    named = embeddings.select(F.col(id_col).alias("id"), first.alias("place"), F.col(vector_col).cast("array<double>").alias("x"))
    rows = named.where(F.coalesce(fine, F.lit(False))).select("id", "place", whole.alias("vector"))
    start = rows.orderBy("place", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in start], np.int64).reshape(len(start), size)
    if not start:
        return Clusters(rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).withColumnRenamed("id", id_col), centroids, [], [])

    schema = f"id {kind}, {_STATE}"
    base = saved(rows.select("id", "vector").mapInArrow(_placed(centroids), schema))
    current, found, scanned = base, _summed(base, size), []
    radii = lambda: np.array([np.sqrt(found.get(k, {"far": 0})["far"]) * (1 + 1e-12) for k in range(len(centroids))])
    since = centroids, radii()
    for _ in range(rounds):
        means = {k: [int(t) // f["n"] for t in f["total"]] for k, f in found.items()}
        centroids = np.array([means.get(k, c) for k, c in enumerate(centroids)], np.int64)
        current = base.mapInArrow(_placed(centroids, since), schema)
        found = _summed(current, size)
        scanned.append(sum(f["scanned"] for f in found.values()))
        if 2 * scanned[-1] > sum(f["n"] for f in found.values()):
            # The bounds have grown too loose: go on from the new places.
            base = current = saved(current)
            since = centroids, radii()
    inertia = [found.get(k, {"inertia": 0})["inertia"] for k in range(len(centroids))]
    return Clusters(current.select(F.col("id").alias(id_col), "cluster", "distance"), centroids, inertia, scanned)

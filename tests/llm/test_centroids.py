"""Clusters equal those of comparing every vector with every centroid in every round."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from footfall.llm.centroids import cluster_embeddings, closer_by
from footfall.llm.queries import embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int, vector int, id int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1, 2, 3) for i, v in enumerate(vectors)], SCHEMA)


def plain(vectors, order, clusters, rounds, size):
    fine = [i for i, v in enumerate(vectors) if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    x = {i: np.floor(64 * np.array(vectors[i], np.float32).astype(float)).astype(int) for i in fine}
    centroids = [x[i] for i in sorted(fine, key=order)[:clusters]]
    for step in range(rounds + 1):
        place = {i: min(range(len(centroids)), key=lambda k: (((x[i] - centroids[k]) ** 2).sum(), k)) for i in fine}
        if step < rounds:
            own = [[x[i] for i in fine if place[i] == k] for k in range(len(centroids))]
            centroids = [sum(v) // len(v) if v else c for v, c in zip(own, centroids)]
    return {i: (place[i], int(((x[i] - centroids[place[i]]) ** 2).sum())) for i in fine}, centroids


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(6, 8)) * 3
    vectors = [(middles[i % 6] + draw.normal(size=8) * 0.2).tolist() for i in range(600)]
    vectors += [vectors[0], vectors[0], None, [], [1.0] * 7, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [1.0] * 7 + [float("inf")]]
    for clusters, rounds in ((6, 5), (9, 2), (1, 1)):
        found = cluster_embeddings(frame(spark, vectors), F.col("vec_id"), clusters, rounds, size=8)
        expected, centroids = plain(vectors, lambda i: i, clusters, rounds, 8)
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.vectors.collect()} == expected
        assert found.centroids.tolist() == [c.tolist() for c in centroids]
        assert sum(found.inertia) == sum(d for _, d in expected.values())
    # Well parted vectors are soon beyond doubt.
    settled = cluster_embeddings(frame(spark, vectors), F.col("vec_id"), 6, 5, size=8)
    assert settled.scanned[-1] < 60


def test_no_vector_comes_nearer_than_the_bound_and_the_bound_is_below_the_full_move():
    draw = np.random.default_rng(4)
    tighter = 0
    for _ in range(200):
        old, new = draw.normal(size=(4, 3)) * 5, None
        new, radii = old + draw.normal(size=(4, 3)), draw.uniform(0, 3, 4)
        bound = closer_by(old, new, radii)
        for k in range(4):
            ways = draw.normal(size=(500, 3))
            x = old[k] + ways / np.linalg.norm(ways, axis=1, keepdims=True) * radii[k]
            nearer = np.linalg.norm(x[:, None] - old, axis=2) - np.linalg.norm(x[:, None] - new, axis=2)
            nearer[:, k] = 0
            assert nearer.max() <= bound[k] + 1e-9
            tighter += bound[k] < 0.9 * np.delete(np.linalg.norm(new - old, axis=1), k).max()
    assert tighter > 200


def test_without_vectors_there_are_no_clusters(spark):
    assert cluster_embeddings(frame(spark, [None, []]), F.col("vec_id")).vectors.collect() == []


def test_the_job_returns_inertia_and_digests(spark, tmp_path):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(60, 64)).tolist()
    frame(spark, vectors).select("vec_id", "embedding").write.parquet(f"{tmp_path}/embeddings.parquet")
    result = embedding_clusters(spark, str(tmp_path))
    assert [t for _, t in result.dtypes] == ["bigint", "int", "bigint", "bigint", "bigint", "string"]
    expected, centroids = plain(vectors, lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest(), 16, 3, 64)
    for r in result.collect():
        assert (r["cluster"], r["distance"]) == expected[r["vec_id"]]
        assert r["cluster_inertia"] == sum(d for k, d in expected.values() if k == r["cluster"])
        assert r["inertia"] == sum(d for _, d in expected.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]].tolist())).encode()).hexdigest()

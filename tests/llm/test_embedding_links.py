import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import embedding_links
from footfall.llm.embedding_links import link_embeddings, linked, quantised


def by_hand(vectors, least=0.9):
    n = len(vectors)
    good = [v is not None and None not in v and np.isfinite(v).all() and np.any(v) for v in vectors]
    cos = lambda a, b: np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b))
    links = [[i != j and good[i] and good[j] and cos(np.array(vectors[i], float), np.array(vectors[j], float)) >= least for j in range(n)] for i in range(n)]
    part = list(range(n))
    for i in range(n):
        for j in range(n):
            if links[i][j] and part[i] != part[j]:
                a, b = sorted((part[i], part[j]))
                part = [a if p == b else p for p in part]
    return [sum(row) for row in links], part


@pytest.mark.parametrize("block", [7, 4096])
def test_links_equal_those_of_comparing_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 12))
    rows = [(centres[i % 8] + rng.normal(size=12) * (0.1 + 0.05 * (i % 5))).astype(np.float32).tolist() for i in range(120)]
    rows += [rows[0]] * 6 + [[2 * x for x in rows[1]], None, [0.0] * 12, [float("nan")] * 12, [None] + rows[2][1:], [float("inf")] + rows[2][1:]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, node string")
    found = sorted(link_embeddings(table, pivots=5, block=block).collect())
    links, part = by_hand(rows)
    assert [r.n_links for r in found] == links
    assert [r.component_id for r in found] == part
    assert [r.kept for r in found] == [p == i for i, p in enumerate(part)]


def test_scattered_vectors_are_sent_to_few_blocks(spark, monkeypatch):
    # Instead of comparing, each pair of blocks reports how many vectors it was sent.
    sent = lambda group: group.head(1).assign(links=len(group), to=None)[["node", "links", "to"]]
    monkeypatch.setattr(embedding_links, "_compare", lambda least: sent)
    vectors = np.random.default_rng(6).normal(size=(20_000, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert link_embeddings(table).agg(F.sum("n_links")).first()[0] <= 16 * 20_000


def test_vectors_of_other_lengths_end_in_zeros(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0, 0.0]), (3, [1.0, 2.0, 9.0])]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_rounding_errors_are_bounded():
    rng = np.random.default_rng(5)
    v = rng.normal(size=(300, 64))
    v /= np.linalg.norm(v, axis=1)[:, None]
    whole, step, error = quantised(v)
    assert np.abs(whole).max() <= 127
    assert np.allclose(np.linalg.norm(v - whole * step[:, None], axis=1), error)
    near = v[:100] + rng.normal(size=(100, 64)) * 0.06
    near /= np.linalg.norm(near, axis=1)[:, None]
    assert (linked(v, near, 0.9) == (v @ near.T >= 0.9)).all()


def test_tables_without_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in link_embeddings(table).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert link_embeddings(table.limit(0)).count() == 0

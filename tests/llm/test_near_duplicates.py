import numpy as np
import pytest

from footfall.llm import near_duplicates
from footfall.llm.near_duplicates import keep_one_per_class, near_duplicate_classes, shingles, signature, similarity


def classes_by_hand(texts):
    """Compare all pairs and join them."""
    sets = [shingles(t) for t in texts]
    part = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            worded = len(sets[i][0]) and len(sets[j][0])
            if texts[i] is not None and texts[i] == texts[j] or worded and similarity(sets[i], sets[j]) >= 0.8:
                a, b = sorted((part[i], part[j]))
                part = [a if p == b else p for p in part]
    return part


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(0)
    agree, true = [], []
    for cut in (0, 40, 150):
        for _ in range(40):
            items = np.unique(rng.integers(0, 2**63, 300).astype(np.uint64))
            counts = rng.integers(1, 9, len(items))
            other = (items[cut:], np.maximum(1, counts[cut:] - rng.integers(0, 2, len(items) - cut)))
            true.append(similarity((items, counts), other))
            agree.append((signature(items, counts) == signature(*other)).mean())
    for k in range(3):
        assert np.mean(agree[40 * k : 40 * k + 40]) == pytest.approx(np.mean(true[40 * k : 40 * k + 40]), abs=0.03)


def test_classes_equal_those_of_comparing_all_pairs(spark, documents, prose):
    texts = [prose.text(n) for n in (3, 8, 60, 120, 200, 400)]
    texts += [prose.changed(texts[k], c) for k in (3, 4, 5) for c in (1, 2, 3, 5) for _ in range(4)]
    shared = prose.text(60)
    texts += [f"{shared} {prose.text(70)}" for _ in range(12)] + [texts[2]] * 5 + ["", "", "...", None, None, texts[0]]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == classes_by_hand(texts)


def test_pairs_are_found_among_thousands_of_pages_on_one_template(spark, documents, prose):
    # Two pages share 88 of 112 runs of words (0.79), the pages of a pair 90 of 110 (0.82).
    template = prose.text(92)
    page = lambda i, own: " ".join([template, *own, *(f"page{i}word{k}" for k in range(12 - len(own)))])
    texts = [page(i, [f"pair{i // 2}a", f"pair{i // 2}b"] if i < 160 else []) for i in range(3000)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(texts)).collect()}
    assert found == {i: i - i % 2 if i < 160 else i for i in range(3000)}


def test_one_row_of_each_class_stays_whole(spark, documents, prose):
    a, b = prose.text(300), prose.text(200)
    texts = [a, a, prose.changed(a, 2), b, None, None, ""]
    docs = documents(texts, ids=[1, 1, 2, 3, 4, None, 5])
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len([r for r in rows if r.doc_id in (1, 2)]) == 1
    assert sorted(r.doc_id or 0 for r in rows if r.doc_id not in (1, 2)) == [0, 3, 4, 5]
    assert set(rows) <= set(docs.collect())


def test_empty_table(spark, documents):
    empty = documents(["x"]).limit(0)
    assert near_duplicate_classes(empty).count() == 0
    assert keep_one_per_class(empty).count() == 0


def test_comparisons_grow_with_a_large_group_and_not_with_its_square(spark, documents, prose, monkeypatch):
    compared, compare = [], near_duplicates._near_pairs
    monkeypatch.setattr(near_duplicates, "_near_pairs", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    original, sums = prose.text(120), []
    texts = [prose.changed(original, prose.random.randint(1, 9)) for _ in range(1000)]
    for size in (500, 1000):
        compared.clear()
        near_duplicate_classes(documents(texts[:size]))
        sums.append(sum(compared[:2]))
    assert sums[1] < 2.4 * sums[0]

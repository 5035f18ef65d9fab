import random

import numpy as np

from footfall.llm.decontamination import Benchmark, edits, find_leaks, keep_unleaked
from footfall.llm.text_hash import word_hashes


def changed(words, n, rng, fresh):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        kind = rng.randrange(3)
        words[at : at + (kind != 1)] = [] if kind == 2 else fresh(1)
    return words


def test_edits_match_a_plain_table():
    rng = random.Random(1)
    for _ in range(60):
        item, words = [[rng.randrange(4) for _ in range(rng.randint(1, 9))] for _ in range(2)]
        row = [0] * (len(words) + 1)
        for i, x in enumerate(item):
            new = [i + 1]
            for j, y in enumerate(words):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert edits(np.array(item, np.uint64), np.array(words, np.uint64)) == min(row)


def test_changed_items_are_found_and_others_left_alone(prose):
    rng = random.Random(2)
    items = [prose.words(n) for n in (6, 15, 25, 40, 60) * 8]
    known = Benchmark(list(range(len(items))), [word_hashes(" ".join(i)) for i in items])
    wanted = found = 0
    for share in (0, 0.1, 0.2):
        for k, item in enumerate(items):
            words = prose.words(30) + changed(item, int(share * len(item)), rng, prose.words) + prose.words(200)
            hits = known.find(" ".join(words))
            assert set(hits) <= {k}
            wanted, found = wanted + 1, found + (k in hits)
    assert found >= 0.97 * wanted
    assert not any(known.find(prose.text(500)) for _ in range(50))


def test_recall_against_comparing_every_passage(spark, documents, prose):
    rng, items, texts = random.Random(4), [prose.words(n) for n in (3, 4, 8, 15, 30)] * 4, []
    items = [item if k < 5 else prose.words(len(item)) for k, item in enumerate(items)]
    for k in range(120):
        item = items[k % len(items)]
        texts.append(" ".join(prose.words(20) + changed(item, rng.randint(0, len(item) // 4), rng, prose.words) + prose.words(20)))
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(documents(texts), spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")).collect()}
    hashed = [word_hashes(" ".join(i)) for i in items]
    exact = {(d, k): n for d, t in enumerate(texts) for k, i in enumerate(hashed) if (n := edits(i, word_hashes(t))) <= int(0.2 * len(i))}
    assert found.items() <= exact.items() and len(found) >= 0.95 * len(exact) > 50


def test_scripts_without_blanks_and_short_items(spark, documents):
    items = ["富士山は日本で一番高い山ですか。", "who wrote war peace", "ใครเขียนหนังสือเล่มนี้"]
    texts = ["前の文。富士山は日本で一番低い山ですか。次の文。", "富士山は高い。", "so who wrote War, Peace?", "who wrote a war peace", "x " + items[2]]
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(tuple(r) for r in find_leaks(documents(texts), known).collect()) == [(0, 0, 1), (2, 1, 0), (4, 2, 0)]


def test_tables(spark, documents, prose):
    item, clean = prose.text(20), prose.text(50)
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, item)], "item_id long, text string")
    docs = documents([clean, f"{clean} {item.upper()}! {clean}", None, "", item, "too short"], ids=[1, 2, 3, 4, 4, None])
    assert sorted((r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, items).collect()) == [(2, 7, 0), (2, 10, 0), (4, 7, 0), (4, 10, 0)]
    kept = keep_unleaked(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted([clean, "", "", "too short"])
    assert find_leaks(docs.limit(0), items).count() == 0
    assert keep_unleaked(docs, items.limit(0)).count() == docs.count()

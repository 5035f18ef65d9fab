import random

import pytest
from pyspark.sql import functions as F

from footfall.llm import quality
from footfall.llm.quality import fit_quality, keep_good, score_quality
from footfall.llm.toxicity import fit_toxicity, score_toxicity


def auc(scores, labels):
    pairs = [(a > b) + 0.5 * (a == b) for a, x in zip(scores, labels) if x for b, y in zip(scores, labels) if not y]
    return sum(pairs) / len(pairs)


def test_a_pair_of_words_can_be_toxic_when_neither_is_alone(spark, documents, prose):
    # Made-up terms stand for an insult and the mention of a group.
    rng, texts, toxic = random.Random(6), [], []
    for i in range(1600):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = prose.words(25) + ["insultword"] * insult + ["groupword"] * group
        rng.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(int(insult and group))
    docs = documents(texts + [None, ""])
    labels = spark.createDataFrame(list(enumerate(toxic[:1200])) + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = sorted(score_toxicity(docs, fit_toxicity(docs, labels)).collect())
    assert auc([r.score for r in rows[1200:1600]], toxic[1200:]) > 0.97
    assert sum(r.predicted == t for r, t in zip(rows[1200:], toxic[1200:])) >= 0.95 * 400
    assert rows[1600].score == rows[1601].score < 0.5


def test_words_that_tell_nothing_alone_are_learned_in_pairs(spark, documents, prose):
    # Made-up terms: a text is toxic if it holds just one of the two, so each alone stands in as many texts of both kinds.
    rng, texts, toxic = random.Random(8), [], []
    for i in range(1600):
        one, other = rng.random() < 0.5, rng.random() < 0.5
        words = prose.words(25) + ["firstword"] * one + ["secondword"] * other
        rng.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(int(one != other))
    docs = documents(texts)
    labels = spark.createDataFrame(list(enumerate(toxic[:1200])), "doc_id long, toxic int")
    rows = sorted(score_toxicity(docs, fit_toxicity(docs, labels)).collect())
    assert sum(r.predicted == t for r, t in zip(rows[1200:], toxic[1200:])) >= 0.9 * 400


def test_broken_texts_are_rejected_and_rows_stay_whole(spark, documents, prose):
    rng, texts, good = random.Random(7), [], []
    for i in range(600):
        words = prose.words(60)
        fine = rng.random() < 0.7
        # Deliberately broken text, made up for the test.
        texts.append(" ".join(words) + "." if fine else " ".join(w + rng.choice(["***", "$$$", "###"]) for w in words))
        good.append(int(fine))
    docs = documents(texts + [None, ""])
    labels = spark.createDataFrame(list(enumerate(good))[:200], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    rows = sorted(score_quality(docs, model).collect())
    assert sum(r.kept == bool(g) for r, g in zip(rows[200:], good[200:])) >= 0.97 * 400
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}


def test_few_labels_in_a_large_table_still_count(spark, documents, prose):
    # Deliberately broken text, made up for the test.
    texts = [" ".join(w + "***" * (i % 2) for w in prose.words(60)) for i in range(900)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(30)], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality(docs, labels, most=30)).collect()
    assert sum(r.kept == (r.doc_id % 2 == 0) for r in rows) >= 0.97 * 900


def test_rows_without_an_id_are_sampled_like_others(spark, documents, prose, monkeypatch):
    sizes, train = [], quality.co_train
    monkeypatch.setattr(quality, "co_train", lambda views, marks: sizes.append(len(marks)) or train(views, marks))
    docs = documents([prose.text(20) for _ in range(900)], ids=[None if i % 3 else i + 1 for i in range(900)])
    labels = spark.createDataFrame([(i + 1, i % 2) for i in range(0, 900, 9)], "doc_id long, quality int")
    fit_quality(docs, labels, most=50)
    assert 50 <= sizes[0] <= 150


def test_labels_of_other_documents_are_an_error(spark, documents):
    labels = spark.createDataFrame([(77, 1)], "doc_id long, quality int")
    with pytest.raises(ValueError, match="none of the quality labels"):
        fit_quality(documents(["some text", "more text"]), labels)


def test_tables_without_rows_or_labels(spark, documents):
    docs = documents(["some text", None]).withColumn("source", F.lit(None).cast("string"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert keep_good(docs, fit_quality(docs, labels)).count() == 2
    assert {r.predicted for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()} <= {0, 1}
    none = docs.limit(0)
    assert keep_good(none, fit_quality(none, labels)).count() == 0
    assert score_toxicity(none, fit_toxicity(none, labels)).count() == 0

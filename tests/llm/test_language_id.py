import random

from footfall.llm.language_id import fit_languages, identify_languages

# Made-up languages: each has syllables of its own.
SOUNDS = {"aa": "lar mon tie sel".split(), "bb": "krz gov wek dnu".split(), "cc": "oua éti ûlo çie".split()}


def sentence(lang, seed, words=30):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_unseen_texts_are_recognised(spark, documents):
    langs = [x for x in SOUNDS for _ in range(60)]
    model = fit_languages(documents([sentence(x, i) for i, x in enumerate(langs)], lang=langs))
    fresh = documents([sentence(x, i + 1000, 12) for i, x in enumerate(langs)] + [None, "", "12 + 3 = 15!"])
    rows = sorted(identify_languages(fresh, model).collect())
    right = [r.lang_pred == x for r, x in zip(rows, langs)]
    assert sum(right) >= 0.97 * len(right)
    assert [(r.lang_pred, r.score, r.trusted) for r in rows[-3:]] == [("und", 0.0, False)] * 3
    assert all(0 <= r.score <= 1 for r in rows)


def test_without_labels_nothing_is_known(spark, documents):
    docs = documents(["some text", None])
    model = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, model).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0

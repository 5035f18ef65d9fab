"""The ready-made jobs and the corpus pipeline on small tables written by the test."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from footfall.llm import queries

# A made-up credential.
SECRET = "password: Xk29vQpL77zRt"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents in two made-up languages with copies, nulls, a benchmark item and a secret; labels; embeddings."""
    draw, folder = random.Random(3), tmp_path_factory.mktemp("tables")
    sounds = {"aa": "lar mon tie sel bor".split(), "bb": "krz gov wek dnu pla".split()}

    def text(lang, n=40):
        return " ".join("".join(draw.choices(sounds[lang], k=draw.randint(1, 3))) for _ in range(n)) + "."

    item = text("aa", 20)
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        broken, toxic = i % 5 == 0, i % 7 == 0
        own = text(lang) + " madeupinsult" * toxic
        # Deliberately broken text, made up for the test.
        rows.append([i, " ".join(w + "***" for w in own.split()) if broken else own, lang, "web", None])
    rows[11][1] = rows[12][1] = rows[13][1] = text("aa", 80)
    rows[17][1] = f"{text('aa')} {item} {text('aa')}"
    rows[19][1] = f"{text('aa')} {SECRET} {text('aa')}"
    rows += [[400, None, None, None, None], [401, "", "aa", None, 0], [402, "12 + 3", None, "web", 6]]
    for row in rows:
        row[4] = len(row[1] or "")
    frame = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    frame([tuple(r) for r in rows], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    frame([(i, int(i % 5 != 0), int(i % 7 == 0)) for i in range(400)], "doc_id long, quality long, toxic long", "labels")
    frame([(1, item), (2, None)], "item_id long, text string", "benchmark")
    vectors = np.random.default_rng(2).normal(size=(60, 64)).astype(np.float32)
    vectors[30:40] = vectors[:10] + 0.01
    frame([(i, v) for i, v in enumerate([*vectors.tolist(), None])], "vec_id long, embedding array<float>", "embeddings")
    return str(folder), {r[0]: r for r in rows}


def rows_by_id(df, types):
    assert [t for _, t in df.dtypes][: len(types)] == types
    found = df.collect()
    by_id = {r[0]: r for r in found}
    assert len(by_id) == len(found)
    return by_id


def test_languages_are_learned_without_the_held_out_fold(spark, tables):
    folder, docs = tables
    found = rows_by_id(queries.document_languages(spark, folder), ["bigint", "boolean", "string", "double"])
    assert found.keys() == docs.keys()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    held = [i for i, r in found.items() if r["held_out"] and i < 400]
    assert sum(found[i]["lang_pred"] == docs[i][2] for i in held) >= 0.95 * len(held)
    assert {found[i]["lang_pred"] for i in (400, 401, 402)} == {"und"} and all(0 <= r["score"] <= 1 for r in found.values())


def test_toxicity_is_learned_without_the_held_out_fold(spark, tables):
    folder, docs = tables
    found = rows_by_id(queries.document_toxicity(spark, folder), ["bigint", "boolean", "double", "int"])
    assert found.keys() == docs.keys()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.5) for i, r in found.items())
    insulting = {i: "madeupinsult" in (docs[i][1] or "") for i in found}
    assert sum(found[i]["predicted"] == insulting[i] for i in found) >= 0.97 * len(found)


def test_embedding_links_equal_plain_cosines(spark, tables):
    folder, _ = tables
    found = rows_by_id(queries.embedding_near_duplicates(spark, folder), ["bigint", "bigint", "bigint", "boolean"])
    assert len(found) == 61 and tuple(found[60]) == (60, 0, 60, True)
    for i in range(10):
        assert tuple(found[i]) == (i, 1, i, True) and tuple(found[30 + i]) == (30 + i, 1, i, False)


def test_secrets_have_the_digest_of_their_written_spans(spark, tables):
    folder, docs = tables
    found = rows_by_id(queries.document_secrets(spark, folder), ["bigint", "bigint", "bigint", "bigint", "string", "string"])
    assert found.keys() == docs.keys()
    place = re.search(re.escape(SECRET), docs[19][1])
    span = f"assign:{place.start()}:{place.end()}"
    assert found[19]["n_assign"] == 1 and span in found[19]["spans"].split(",")
    assert found[19]["base_sha256"] == hashlib.sha256(span.encode()).hexdigest()
    assert found[400]["base_sha256"] == hashlib.sha256(b"").hexdigest() and found[400]["spans"] == ""


def test_shards_are_even_and_their_slots_have_no_gaps(spark, tables):
    folder, docs = tables
    found = rows_by_id(queries.document_shards(spark, folder), ["bigint", "bigint", "bigint", "string", "int", "bigint", "int"])
    shards = defaultdict(list)
    for i, r in found.items():
        text = (docs[i][1] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "rows", None)
        shards[r["shard"]].append(r["slot"])
    assert found.keys() == docs.keys() and shards.keys() == set(range(8))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_the_pipeline_drops_what_it_should_and_keeps_the_rest(spark, tables):
    folder, docs = tables
    tokens = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, folder).collect()}
    broken = {i for i in range(400) if i % 5 == 0}
    assert len(tokens.keys() & broken) <= 0.03 * len(broken)
    assert len(tokens.keys() & {11, 12, 13}) == 1 and 17 not in tokens
    clean = set(range(400)) - broken - {11, 12, 13, 17}
    assert len(tokens.keys() & clean) >= 0.97 * len(clean)


def test_every_stage_but_the_last_keeps_the_columns_of_documents(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema == docs.schema
    hidden = corpus_pipeline.without_secrets(spark, docs, folder).where("doc_id = 19").first()
    assert "Xk29" not in hidden["text"] and hidden["n_chars"] == len(hidden["text"])

"""Tokens equal those of the library, however texts are cut, and decode to the same bytes."""

import pytest

from footfall.llm.byte_pairs import PATTERN, decode_bytes, encode_bytes, load_ranks, ranks_path
from footfall.llm.queries import document_byte_pairs


@pytest.fixture(scope="module")
def library():
    return load_ranks(ranks_path(None), PATTERN).library


def test_chunks_give_the_tokens_of_the_whole_text(spark, prose, documents, library):
    mixed = " ".join(prose.text(3) + end for end in ("  \n\n", "'s!'t", " \t x", "漢字、かな", "1234 ½", "\x1c\x85", "…'re ", "'ll") * 40)
    texts = [None, "", "a", " ", prose.text(2000), mixed, "a" * 5000, " " * 3000, "no" * 900 + " " + prose.text(300), mixed, "\n \n" * 800 + "x", "漢" * 2000 + "。"]
    docs = documents(texts)
    for chunk, overlap in ((200, 20), (1000, 150)):
        found = {r["doc_id"]: r["token_ids"] for r in encode_bytes(docs, chunk=chunk, overlap=overlap).collect()}
        assert found == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = decode_bytes(encode_bytes(docs, chunk=200, overlap=20))
    assert {r["doc_id"]: bytes(r["decoded"]) for r in decoded.collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_tokens_cut_within_a_character_decode(spark, library):
    ids = library.encode_ordinary("𓀀")
    assert len(ids) > 1
    rows = spark.createDataFrame([(ids[:1],), (ids[1:],), ([],), (None,)], "token_ids array<int>")
    parts = [bytes(r["decoded"]) for r in decode_bytes(rows).collect()]
    assert parts[0] + parts[1] == "𓀀".encode() and parts[2:] == [b"", b""]
    with pytest.raises(ValueError, match="decoded"):
        decode_bytes(decode_bytes(rows))


def test_an_empty_table_has_no_tokens(spark, documents):
    assert encode_bytes(documents([])).collect() == []


def test_the_job_returns_digests(spark, documents, tmp_path):
    documents(["Hello world.", None]).write.parquet(f"{tmp_path}/documents.parquet")
    result = document_byte_pairs(spark, str(tmp_path))
    assert result.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    nothing = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    rows = {r["doc_id"]: r for r in result.collect()}
    assert tuple(rows[1]) == (1, 0, nothing, nothing) and rows[0]["n_tokens"] > 1

import functools
import random

import pytest

from footfall.llm.sentence_pieces import Chunk, borders, decode_tokens, encode_texts, load_model, model_path, product


@pytest.fixture(scope="module")
def model():
    return load_model(model_path(None))


def cut(model, text, size):
    marked = "▁" + text.replace(" ", "▁")
    around, chunks = model.longest + 1, []
    for low in range(0, len(marked), size):
        high, offset = min(low + size, len(marked)), max(low - around, 0)
        chunks.append(Chunk(model, marked[offset : high + around], offset, low, high))
    return chunks


def in_chunks(model, text, size):
    chunks = cut(model, text, size)
    ends = borders([c.transfer() for c in chunks])
    return [i for c, (a, b) in zip(chunks, ends) for i in c.encode(a, b)]


def odd_texts(prose):
    rng = random.Random(3)
    return [
        prose.text(80),
        "".join(rng.choices("abcdefghij", k=500)),
        "x" * 333,
        " " * 200,
        "a  b   c    d " * 20,
        "日本語の文章です。" * 30,
        "é ½ﬁ\u0000\n\n\t ö▁ü" * 20,
        "".join(chr(rng.randint(32, 0x2FFF)) for _ in range(400)),
        "q",
    ]


@pytest.mark.parametrize("size", [17, 64, 333])
def test_chunks_give_the_tokens_of_the_whole_text(model, prose, size):
    for text in odd_texts(prose):
        assert in_chunks(model, text, size) == model.library.encode(text), text[:30]


def test_matrices_may_be_joined_in_any_grouping(model, prose):
    for text in odd_texts(prose)[:4]:
        matrices = [c.transfer() for c in cut(model, text, 40)]
        a, b, c = matrices[0], matrices[1], matrices[2]
        assert product(product(a, b), c) == product(a, product(b, c))
        ends = borders(matrices)
        (first, middle), (_, last) = borders([functools.reduce(product, matrices[:2]), functools.reduce(product, matrices[2:])])
        assert (first, middle, last) == (ends[0][0], ends[1][1], ends[-1][1])
        assert borders(matrices[:2], first, middle) + borders(matrices[2:], middle, last) == ends


def test_tables_encode_as_the_library_and_decode_to_the_text(spark, documents, model, prose):
    texts = [t.replace("▁", "_") for t in odd_texts(prose)] + [None, "", "x" * 333]
    docs = documents(texts)
    rows = decode_tokens(encode_texts(docs, chunk=100, together=2)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.token_ids == model.library.encode(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "")
    assert encode_texts(docs.limit(0)).count() == 0

"""Byte-level BPE encoding and decoding of texts of any length.

Such a tokenizer first splits a text by a pattern, then merges bytes within each match.
Texts of ordinary length go whole through the tiktoken library. A giant text is cut
into chunks that overlap. Every chunk is split from its own first character on, which
may be the middle of a match. But the pattern never looks back: from the first place
at which the chunk and the one before both begin a match, both go on alike. At that
place the text is cut for good, and the pieces are encoded apart from each other.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from footfall.llm.graph import saved

RANKS = "byte_bpe_multi_50k.tiktoken"
# How texts are split before bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 18
OVERLAP = 1 << 10
# Characters, or tokens, handed on at once.
_AT_ONCE = 1 << 20


class BytePairs:
    """A rank file of tiktoken: the library's encoder, and the bytes of every token."""

    def __init__(self, path: str, pattern: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.library = tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.bytes = {rank: token for token, rank in ranks.items()}
        # The library counts a few characters less as white space than Python does.
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


@functools.cache
def load_ranks(path: str, pattern: str) -> BytePairs:
    return BytePairs(path, pattern)


def ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _portions(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """First row and number of rows of runs whose sizes add up to about ``_AT_ONCE``."""
    first, held = 0, 0
    for i, size in enumerate(sizes, 1):
        held += size
        if held >= _AT_ONCE or i == len(sizes):
            yield first, i - first
            first, held = i, 0


def _encoded(path: str, pattern: str):
    """Adds the token ids of the last column's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_ranks(path, pattern).library
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for first, n in _portions(pc.binary_length(texts).fill_null(0).to_pylist()):
                found = [np.array(library.encode_ordinary(t or ""), np.int32) for t in texts.slice(first, n).to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(found))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, n).columns[:-1], ids], [*batch.schema.names[:-1], "token_ids"])

    return run


def _cut(chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for number, low in enumerate(range(0, len(text), chunk)):
                    last = low + chunk >= len(text)
                    yield pa.RecordBatch.from_pylist([{"node": node, "number": number, "last": last, "part": text[low : low + chunk + overlap]}], schema)

    schema = pa.schema([("node", pa.binary()), ("number", pa.int32()), ("last", pa.bool_()), ("part", pa.string())])
    return run


def _places(chunk: int, overlap: int, path: str, pattern: str):
    """For both borders of a chunk, the places just after it at which a match begins, counted from the border.

    Places after white space are left out: a match of white space depends on what follows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = load_ranks(path, pattern).pattern
        for batch in batches:
            for row in batch.to_pylist():
                begins = [m.start() for m in split.finditer(row["part"]) if m.start() and not row["part"][m.start() - 1].isspace()]
                head = [0] + [b for b in begins if b < overlap]
                tail = [b - chunk for b in begins if chunk <= b < chunk + overlap]
                borders = [(row["number"], "head", head)] * (row["number"] > 0) + [(row["number"] + 1, "tail", tail)] * (not row["last"])
                for border, side, places in borders:
                    yield pa.RecordBatch.from_pylist([{"node": row["node"], "border": border, side: places}], schema)

    places = pa.list_(pa.int32())
    schema = pa.schema([("node", pa.binary()), ("border", pa.int32()), ("head", places), ("tail", places)])
    return run


def encode_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks: str | None = None,
    pattern: str = PATTERN,
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """One row per document: ``id_col`` and ``token_ids``, as tiktoken's ``encode_ordinary`` gives them.

    ``ranks`` is the path of a rank file on every worker; by default the one in the
    folder that TOKENIZER_DIR names. ``pattern`` must not look back. Texts of more than
    ``chunk`` characters are encoded in pieces, each different text once; one in which
    two chunks find no common place in their ``overlap``, such as a single word longer
    than that, is encoded whole. Null and empty texts have no tokens. Repeated rows stay
    repeated; other columns are not looked at.
    """
    path = ranks_path(ranks)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    encoded = _encoded(path, pattern)
    short = rows.where(~giant).mapInArrow(encoded, f"id {kind}, token_ids array<int>")

    large = rows.where(giant).withColumn("node", F.unhex(F.sha2("text", 256)))
    once = large.groupBy("node").agg(F.first("text").alias("text"))
    chunks = once.mapInArrow(_cut(chunk, overlap), "node binary, number int, last boolean, part string")
    chunks = saved(chunks.repartition("node", "number"))
    places = chunks.mapInArrow(_places(chunk, overlap, path, pattern), "node binary, border int, head array<int>, tail array<int>")
    # Two rows per border, one from either side.
    borders = places.groupBy("node", "border").agg(F.max("head").alias("head"), F.max("tail").alias("tail"))
    borders = saved(borders.select("node", "border", F.array_min(F.array_intersect("head", "tail")).alias("place")))
    apart = borders.where("place IS NULL").select("node").distinct()

    begin = borders.select("node", F.col("border").alias("number"), F.col("place").alias("begin"))
    end = borders.select("node", (F.col("border") - 1).alias("number"), F.col("place").alias("end"))
    cut = chunks.join(apart, "node", "left_anti").join(begin, ["node", "number"], "left").join(end, ["node", "number"], "left")
    start = F.coalesce("begin", F.lit(0))
    piece = F.substring("part", start + 1, F.coalesce(F.col("end") + chunk, F.length("part")) - start)
    whole = once.join(apart, "node", "left_semi").select("node", F.lit(0).alias("number"), "text")
    pieces = cut.select("node", "number", piece.alias("text")).union(whole)
    tokens = pieces.mapInArrow(encoded, "node binary, number int, token_ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("number", "token_ids")))
    joined = tokens.groupBy("node").agg(F.flatten(F.transform(in_order, lambda p: p["token_ids"])).alias("token_ids"))
    return short.union(large.join(joined, "node").select("id", "token_ids")).withColumnRenamed("id", id_col)


def decode_bytes(encoded: DataFrame, ranks: str | None = None, pattern: str = PATTERN, ids_col: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for in a new column ``into``.

    Bytes are joined as they are, so ids that were cut in the middle of a character
    decode too. No or null ids give no bytes; an id without a token is an error.
    """
    if into in encoded.columns:
        raise ValueError(f"there is a column {into!r} already")
    path = ranks_path(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = load_ranks(path, pattern).bytes.__getitem__
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            for first, n in _portions(pc.list_value_length(ids).fill_null(0).to_pylist()):
                texts = [b"".join(map(token, row or ())) for row in ids.slice(first, n).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, n).columns, pa.array(texts, pa.binary())], [*batch.schema.names, into])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField(into, BinaryType())]))

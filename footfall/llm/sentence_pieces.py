"""SentencePiece encoding and decoding of texts of any length.

A text of ordinary length is encoded whole by the SentencePiece library. A giant
text is cut into chunks that different tasks encode, with the same result. For
this, byte-pair encoding is read as a best path: a row of pieces is the encoding
of a text exactly if every two neighbours are the encoding of their joined text,
so a step from piece to piece weighs 0 if that holds and minus infinity if not. A
piece may reach over the border of two chunks. Each chunk therefore gives a
max-plus transfer matrix, from the pieces that may reach into it to those that may
reach out. Products of the matrices are formed for stretches of many chunks at a
time, then for the text. They fix the pieces on the borders of the stretches, those
fix the pieces on the borders of the chunks, and with these each chunk traces its
own part of the path.

Between the starts of two words no piece reaches over, so only the ends of a
chunk, or all of it where it holds no blank, need the path search.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.llm.graph import saved

MODEL = "piece_bpe_32k.model"
CHUNK = 1 << 16
_BLANK = "▁"
_AT_ONCE = 400_000
# A piece in a text: where it starts and where it ends.
Place = tuple[int, int]
# A finite entry of a transfer matrix: the piece that reaches in and the piece that reaches out.
Entry = tuple[int, int, int, int]


class PieceModel:
    """A byte-pair SentencePiece model that keeps texts as they are."""

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        own = [i for i in range(self.library.vocab_size()) if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.ids = {self.library.id_to_piece(i): i for i in own}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        probe = "  a  B\n½ﬁ "
        if self.library.decode(self.library.encode(probe)) != probe or any(_BLANK in p.lstrip(_BLANK) for p in self.ids):
            raise ValueError(f"{path}: only models that change no text and begin pieces at blanks are supported")
        self.joins = functools.lru_cache(1 << 18)(self._joins)

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short marked text: merge the best pair, the leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.ids:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _joins(self, left: str, right: str) -> bool:
        """Do the two pieces stay as they are when their texts are encoded together?"""
        return self.merged(left + right) == ([left, right] if left else [right])

    def steps(self, text: str, at: int, left: str) -> Iterator[int]:
        """Ends of the pieces that may follow ``left`` at a place; a character without a piece stands alone."""
        if text[at] not in self.ids:
            yield at + 1
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            if text[at:end] in self.ids and self.joins(left, text[at:end]):
                yield end

    def trace(self, text: str, first: Place, stop: int) -> dict[int, int]:
        """Start of the piece that ends at each reachable place; pieces start after ``first`` and before ``stop``."""
        came = {first[1]: first[0]}
        for at in range(first[1], stop):
            if at in came:
                for end in self.steps(text, at, text[came[at] : at]):
                    came[end] = at
        return came

    def piece_ids(self, piece: str) -> list[int]:
        """Id of a piece, or the ids of its bytes if it has none."""
        known = self.ids.get(piece)
        return [known] if known is not None else [self.library.piece_to_id(f"<0x{b:02X}>") for b in piece.encode("utf-8", "replace")]


@functools.cache
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class Chunk:
    """Characters ``low`` to ``high`` of a marked text, with enough around them for pieces that reach over.

    Places count from the start of the marked text, which is the text with a
    blank before it and every blank written as SentencePiece does.
    """

    def __init__(self, model: PieceModel, text: str, offset: int, low: int, high: int) -> None:
        self.model, self.text, self.offset, self.low, self.high = model, text, offset, low - offset, high - offset
        starts = [self.low] if low == 0 else []
        if not starts and (found := self._word_start(range(self.low, self.high))) is not None:
            starts = [found]
        self.first = starts[0] if starts else None
        self.last = self._word_start(range(self.high - 1, self.first, -1)) if starts else None
        self.last = self.first if self.last is None else self.last

    def _word_start(self, places: range) -> int | None:
        return next((i for i in places if i and self.text[i] == _BLANK != self.text[i - 1]), None)

    def reaching(self, border: int) -> list[Place]:
        """Pieces that start before a border and end at it or after it."""
        if border == 0 and self.offset == 0:
            return [(0, 0)]
        model, found = self.model, []
        for start in range(max(border - model.longest, 0), border):
            for end in range(border, min(start + model.longest, len(self.text)) + 1):
                piece = self.text[start:end]
                if (piece in model.ids and model.joins("", piece)) or (len(piece) == 1 and piece not in model.ids):
                    found.append((start, end))
        return found

    def _leaving(self, came: dict[int, int]) -> list[Place]:
        return [(start, end) for end, start in came.items() if start < self.high <= end]

    def transfer(self) -> list[Entry]:
        """The finite entries of the transfer matrix: start and end of the piece that reaches in and of that which reaches out."""
        out, shared = [], None
        for first in self.reaching(self.low):
            if self.first is None:
                leaving = self._leaving(self.model.trace(self.text, first, self.high))
            elif self.first in self.model.trace(self.text, first, self.first) or first[1] == self.first:
                shared = shared or self._leaving(self.model.trace(self.text, (self.last, self.last), self.high))
                leaving = shared
            else:
                leaving = []
            out += [tuple(x + self.offset for x in (*first, *last)) for last in leaving]
        return out

    def _path(self, first: Place, last: Place) -> list[int]:
        """Ids of the pieces after ``first`` up to and with ``last``."""
        came, pieces, at = self.model.trace(self.text, first, last[0] + 1), [], last[1]
        came[last[1]] = last[0]
        while at > first[1]:
            pieces.append(self.text[came[at] : at])
            at = came[at]
        return [i for piece in reversed(pieces) for i in self.model.piece_ids(piece)]

    def encode(self, first: Place, last: Place) -> list[int]:
        """Ids of the pieces that start in the chunk, given the pieces on its borders."""
        first, last = ((a - self.offset, b - self.offset) for a, b in (first, last))
        if self.first is None:
            return self._path(first, last)
        ids = []
        if self.first > first[1]:
            start = self.model.trace(self.text, first, self.first)[self.first]
            ids = self._path(first, (start, self.first))
        # The library puts the first blank back.
        ids += self.model.library.encode(self.text[self.first + 1 : self.last].replace(_BLANK, " ")) if self.last > self.first else []
        return ids + self._path((self.last, self.last), last)


def product(first: list[Entry], second: list[Entry]) -> list[Entry]:
    """The transfer matrix of two stretches in a row. It is associative, so stretches may be joined in any grouping."""
    onward: dict[Place, list[Place]] = {}
    for a, b, c, d in second:
        onward.setdefault((a, b), []).append((c, d))
    return sorted({(a, b, *last) for a, b, c, d in first for last in onward.get((c, d), ())})


def borders(matrices: list[list[Entry]], first: Place = (0, 0), last: Place | None = None) -> list[tuple[Place, Place]]:
    """The pieces on both borders of every stretch, on the one path of weight 0 from ``first``, through all matrices, to ``last``."""
    reached, steps = {first}, []
    for matrix in matrices:
        steps.append({(c, d): (a, b) for a, b, c, d in matrix if (a, b) in reached})
        reached = set(steps[-1])
    out, at = [], last or next(iter(reached))
    for step in reversed(steps):
        out.append((step[at], at))
        at = step[at]
    return out[::-1]


def _portions(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of runs whose sizes add up to about ``most``."""
    first, held = 0, 0
    for i, size in enumerate(sizes):
        held += size
        if held >= most or i == len(sizes) - 1:
            yield first, i + 1 - first
            first, held = i + 1, 0


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_model(path).library
        for batch in batches:
            for first, n in _portions(pc.binary_length(batch.column(1)).fill_null(0).to_pylist(), _AT_ONCE):
                part = batch.slice(first, n)
                found = [np.array(ids, np.int32) for ids in library.encode([t or "" for t in part.column(1).to_pylist()], num_threads=1)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, np.concatenate(found))], ["id", "text", "token_ids"])

    return run


def _cut(path: str, chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = load_model(path).longest + 1
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                marked = _BLANK + text.replace(" ", _BLANK)
                for low in range(0, len(marked), chunk):
                    high, offset = min(low + chunk, len(marked)), max(low - around, 0)
                    row = {"node": node, "low": low, "high": high, "offset": offset, "part": marked[offset : high + around]}
                    yield pa.RecordBatch.from_pylist([row])

    return run


def _transfers(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in batches:
            rows = batch.to_pylist()
            found = [[x for entry in Chunk(model, r["part"], r["offset"], r["low"], r["high"]).transfer() for x in entry] for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("low"), pa.array(found, pa.list_(pa.int64()))], ["node", "low", "matrix"])

    return run


def _matrices(group: pd.DataFrame) -> list[list[Entry]]:
    return [[tuple(e) for e in np.asarray(m).reshape(-1, 4).tolist()] for m in group["matrix"]]


def _joined(group: pd.DataFrame) -> pd.DataFrame:
    """One matrix for all chunks of a stretch."""
    group = group.sort_values("low")
    whole = functools.reduce(product, _matrices(group))
    return pd.DataFrame({"node": group["node"][:1], "stretch": group["stretch"][:1], "low": group["low"][:1], "matrix": [[x for e in whole for x in e]]})


def _between(group: pd.DataFrame) -> pd.DataFrame:
    """The pieces on the borders of every stretch of a text."""
    group = group.sort_values("low")
    found = borders(_matrices(group))
    return pd.DataFrame({"node": group["node"], "stretch": group["stretch"], "around": [[*a, *b] for a, b in found]})


def _inside(group: pd.DataFrame) -> pd.DataFrame:
    """The pieces on the borders of every chunk of a stretch, given those on the borders of the stretch."""
    group = group.sort_values("low")
    a, b, c, d = map(int, group["around"].iloc[0])
    found = borders(_matrices(group), (a, b), (c, d))
    return pd.DataFrame({"node": group["node"], "low": group["low"], "ends": [[*a, *b] for a, b in found]})


def _traced(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in batches:
            ids = []
            for r in batch.to_pylist():
                a, b, c, d = r["ends"]
                ids.append(Chunk(model, r["part"], r["offset"], r["low"], r["high"]).encode((a, b), (c, d)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("low"), pa.array(ids, pa.list_(pa.int32()))], ["node", "low", "ids"])

    return run


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None, chunk: int = CHUNK, together: int = 256) -> DataFrame:
    """One row per document: ``id_col``, ``text_col`` and ``token_ids``.

    ``model`` is the path of a SentencePiece model on every worker; by default the
    one in the folder that TOKENIZER_DIR names. Texts of more than ``chunk``
    characters are encoded in chunks, each different text once. The transfer matrices of
    ``together`` chunks are multiplied in one task, and those products per text. Null and empty
    texts have no tokens. Repeated rows stay repeated; other columns are not
    looked at.
    """
    path = model_path(model)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    whole = rows.where(~giant).mapInArrow(_encoded(path), f"id {kind}, text string, token_ids array<int>")

    large = rows.where(giant).withColumn("node", F.unhex(F.md5("text")))
    once = large.groupBy("node").agg(F.first("text").alias("text"))
    chunks = once.mapInArrow(_cut(path, chunk), "node binary, low bigint, high bigint, offset bigint, part string")
    chunks = saved(chunks.repartition("node", "low"))
    stretch = F.floor(F.col("low") / (chunk * together)).alias("stretch")
    matrices = saved(chunks.mapInArrow(_transfers(path), "node binary, low bigint, matrix array<bigint>").select("*", stretch))
    products = matrices.groupBy("node", "stretch").applyInPandas(_joined, "node binary, stretch bigint, low bigint, matrix array<bigint>")
    around = products.groupBy("node").applyInPandas(_between, "node binary, stretch bigint, around array<bigint>")
    ends = matrices.join(around, ["node", "stretch"]).groupBy("node", "stretch").applyInPandas(_inside, "node binary, low bigint, ends array<bigint>")
    parts = chunks.join(ends, ["node", "low"]).mapInArrow(_traced(path), "node binary, low bigint, ids array<int>")
    tokens = parts.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("low", "ids"))).alias("parts"))
    tokens = tokens.select("node", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("token_ids"))
    found = whole.union(large.join(tokens, "node").select("id", "text", "token_ids"))
    return found.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "token_ids")


def decode_tokens(encoded: DataFrame, model: str | None = None, ids_col: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids in a new column ``into``; no or null ids give an empty text."""
    if into in encoded.columns:
        raise ValueError(f"there is a column {into!r} already")
    path = model_path(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_model(path).library
        for batch in batches:
            tokens = batch.schema.get_field_index(ids_col)
            for first, n in _portions(pc.list_value_length(batch.column(tokens)).fill_null(0).to_pylist(), _AT_ONCE):
                part = batch.slice(first, n)
                texts = [library.decode(ids) if ids else "" for ids in part.column(tokens).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*batch.schema.names, into])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField(into, StringType())]))

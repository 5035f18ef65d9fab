"""Quality of documents by co-training two classifiers that see different things.

One classifier reads the text: which kinds of characters follow each other, how
often words repeat, how long they are. The other reads the page's metadata:
source, language and length. Each marks the unlabelled documents it is sure of,
and these join the other's training rows in the next round. In the end a third
fit, on labelled rows that neither has seen, weighs and calibrates the two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.graph import written
from footfall.llm.text_hash import code_points, is_letter, word_hashes

_KINDS = 10
_SOURCES, _LANGUAGES, _LENGTHS = 64, 16, 32


def text_features(text: str | None) -> np.ndarray:
    """Shares of pairs of character kinds, and measures of repetition and word length, of a whole text."""
    text = text or ""
    codes = code_points(text)
    letter = is_letter(codes)
    upper = letter & (code_points(text.lower())[: len(codes)] != codes) if len(text.lower()) == len(text) else letter & (codes < 91)
    kind = np.full(len(codes), 9, np.int64)
    for i, one in enumerate((" ", "\n", ".", ",", "|", "!")):
        kind[codes == ord(one)] = i
    kind[(codes >= 48) & (codes <= 57)] = 6
    kind[letter] = 7
    kind[upper] = 8
    pairs = np.bincount(kind[:-1] * _KINDS + kind[1:], minlength=_KINDS**2) / max(len(codes) - 1, 1) if len(codes) else np.zeros(_KINDS**2)
    words = word_hashes(text)
    n = len(words)
    counts = np.unique(words, return_counts=True)[1] if n else np.zeros(1)
    repeated = float((words[1:] == words[:-1]).mean()) if n > 1 else 0.0
    runs = len(np.unique(words[1:] * np.uint64(31) + words[:-1])) / (n - 1) if n > 1 else 1.0
    shape = [n == 0, np.log1p(n) / 10, len(counts) / max(n, 1), counts.max() / max(n, 1), repeated, runs, letter.sum() / max(n, 1) / 10]
    return np.concatenate([np.sqrt(pairs), shape]).astype(np.float32)


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Source and language as hashed categories, the length by powers of the square root of two."""
    x = np.zeros(_SOURCES + _LANGUAGES + _LENGTHS, np.float32)
    x[zlib.crc32(str(source).encode()) % _SOURCES] = 1
    x[_SOURCES + zlib.crc32(str(lang).encode()) % _LANGUAGES] = 1
    x[_SOURCES + _LANGUAGES + min(int(2 * np.log2(1 + max(n_chars or 0, 0))), _LENGTHS - 1)] = 1
    return x


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, shrink: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression (the last one is the constant), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], shrink)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = _sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + penalty * w
        bend = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        w = w - np.linalg.solve(bend, slope)
    return w


@dataclass
class QualityModel:
    text: np.ndarray
    metadata: np.ndarray
    joint: np.ndarray

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        views = np.column_stack([text @ self.text[:-1] + self.text[-1], metadata @ self.metadata[:-1] + self.metadata[-1]])
        return _sigmoid(np.clip(views, -12, 12) @ self.joint[:-1] + self.joint[-1])


def co_train(views: tuple[np.ndarray, np.ndarray], quality: np.ndarray, rounds: int = 4, sure: float = 0.97) -> QualityModel:
    """Fit on both views of all rows; ``quality`` is 1, 0 or -1 for a row without a label."""
    labelled = np.flatnonzero(quality >= 0)
    if not len(labelled):
        return QualityModel(*(np.zeros(v.shape[1] + 1) for v in views), np.array([0.0, 0.0, 5.0]))
    kept = labelled[::4] if len(labelled) >= 40 else labelled
    seen = np.setdiff1d(labelled, kept) if len(labelled) >= 40 else labelled
    free = np.flatnonzero(quality < 0)
    given = [(seen, quality[seen].astype(float), np.ones(len(seen)))] * 2
    fits = [np.zeros(0)] * 2
    for _ in range(rounds):
        fits = [_logistic(v[rows], y, weight) for v, (rows, y, weight) in zip(views, given)]
        given = []
        for other in (1, 0):
            p = _sigmoid(views[other][free] @ fits[other][:-1] + fits[other][-1])
            told = np.flatnonzero((p >= sure) | (p <= 1 - sure))
            given.append((np.concatenate([seen, free[told]]), np.concatenate([quality[seen], p[told] >= 0.5]).astype(float), np.concatenate([np.ones(len(seen)), np.full(len(told), 0.3)])))
    logits = np.column_stack([v[kept] @ f[:-1] + f[-1] for v, f in zip(views, fits)])
    return QualityModel(*fits, _logistic(np.clip(logits, -12, 12), quality[kept].astype(float), np.ones(len(kept)), 0.1))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text = [text_features(x.as_py()) for x in batch.column("text")]
    metadata = [metadata_features(*(x.as_py() for x in row)) for row in zip(*(batch.column(c) for c in ("source", "lang", "n_chars")))]
    return np.array(text).reshape(len(text), _KINDS**2 + 7), np.array(metadata).reshape(len(text), _SOURCES + _LANGUAGES + _LENGTHS)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        joined = np.column_stack(_views(batch)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array([row.tobytes() for row in joined], pa.binary())], ["quality", "views"])


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 16_000) -> QualityModel:
    """Co-train on about ``most`` documents with a label and as many without, chosen by a hash of the whole row.

    ``docs`` has ``doc_id, text, source, lang, n_chars``; ``labels`` has
    ``doc_id, quality`` (0 or 1; null is no label). Equal rows count once. Without
    any label every document counts as good; labels that all belong to other
    documents are an error.
    """
    columns = docs.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("long").alias("n_chars"))
    columns = columns.withColumn("row", F.xxhash64(*columns.columns))
    marked = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    keys = columns.select("doc_id", "row").distinct().join(marked, "doc_id", "left")
    keys = written(keys.select("row", F.coalesce("quality", F.lit(-1)).alias("quality")))
    known = F.col("quality") >= 0
    found = {r.known: r["count"] for r in keys.groupBy(known.alias("known")).count().collect()}
    if found and True not in found and not marked.isEmpty():
        raise ValueError("none of the quality labels belongs to one of the documents")
    # Labelled documents may be few: each kind has its own rate.
    place = F.pmod("row", F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(known, float(most) / found.get(True, 1)).otherwise(float(most) / found.get(False, 1))
    sample = columns.join(F.broadcast(keys.where(place < rate)), "row").select("quality", "text", "source", "lang", "n_chars")
    rows = sorted((bytes(r.views), r.quality) for r in sample.mapInArrow(_packed, "quality int, views binary").distinct().collect())
    width = _KINDS**2 + 7
    joined = np.frombuffer(b"".join(v for v, _ in rows), np.float32).reshape(len(rows), width + _SOURCES + _LANGUAGES + _LENGTHS)
    order = np.random.default_rng(5).permutation(len(rows))
    quality = np.array([q for _, q in rows], np.int64)[order]
    return co_train((joined[order, :width], joined[order, width:]), quality)


def score_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (probability of good quality) and ``kept``.

    Whole texts are read. Null and empty texts, sources, languages and lengths
    are values like any other. Repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(*_views(batch)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(score >= least)], ["doc_id", "score", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = docs.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("long").alias("n_chars"))
    return columns.mapInArrow(run, f"doc_id {kind}, score double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged and with all their columns, whose score is at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(*_views(batch)) >= least))

    return docs.mapInArrow(run, docs.schema)

"""Language of every text from averaged subword embeddings and a linear softmax.

Subwords are runs of two to four characters that begin, end or lie within a
word, hashed into a fixed number of buckets. A text is the mean of its buckets'
embeddings, a linear layer turns the mean into one score per language, and both
are trained together by stochastic gradient descent. Scores are made
probabilities by a temperature fitted on rows left out of training, and the
score from which a prediction is trusted is fitted on the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_hash import code_points, is_letter, mix

BUCKETS = 1 << 14
DIMENSIONS = 16
UNKNOWN = "und"


def subwords(text: str | None) -> np.ndarray:
    """Share of each bucket among the subwords of a whole text; all zero without a letter."""
    codes = code_points((text or "").lower())
    letters = is_letter(codes)
    if not letters.any():
        return np.zeros(BUCKETS, np.float32)
    codes = np.concatenate([[0], np.where(letters, codes, 0), [0, 0]]).astype(np.uint64)
    inner, counts = codes > 0, np.zeros(BUCKETS)
    rolled = codes.copy()
    for size in (2, 3, 4):
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + codes[size - 1 :]
        whole = inner[1 : len(rolled) + 1] if size > 2 else inner[: len(rolled)] | inner[1 : len(rolled) + 1]
        if size == 4:
            whole = whole & inner[2 : len(rolled) + 2]
        counts += np.bincount((mix(rolled[whole]) >> np.uint64(50)).astype(np.int64), minlength=BUCKETS)
    return (counts / counts.sum()).astype(np.float32)


@dataclass
class LanguageModel:
    """``weights``: one row per bucket, one column per language (embeddings times the linear layer)."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    trusted: float

    def predict(self, text: str | None) -> tuple[str, float]:
        shares = subwords(text)
        if not self.languages or not shares.any():
            return UNKNOWN, 0.0
        p = _softmax((shares @ self.weights + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(shares: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 8, rate: float = 4.0) -> LanguageModel:
    """Fit on sparse texts ``(buckets, shares)``; every tenth text is kept for the calibration."""
    names = sorted(set(labels))
    y = np.array([names.index(x) for x in labels], np.int64)
    rng = np.random.default_rng(7)
    order = rng.permutation(len(y))
    held = order[::10] if len(y) >= 50 else order
    fit = np.setdiff1d(order, held) if len(y) >= 50 else order
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fit):
            buckets, weight = shares[i]
            mean = weight @ embed[buckets]
            error = _softmax(mean @ layer + bias)
            error[y[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
            embed[buckets] -= step * np.outer(weight, back)
    weights = embed @ layer
    logits = np.array([w @ weights[b] + bias for b, w in (shares[i] for i in held)]).reshape(len(held), len(names))
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean() for t in grid]
    temperature = float(grid[int(np.argmin(loss))])
    p = _softmax(logits / temperature)
    return LanguageModel(names, weights, bias, temperature, _trusted_from(p.max(1), p.argmax(1) == y[held]))


def _trusted_from(score: np.ndarray, right: np.ndarray, precision: float = 0.99) -> float:
    """Lowest score at and above which at least ``precision`` of the predictions are right."""
    order = np.argsort(-score)
    share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(share >= precision)
    return float(score[order[enough[-1]]]) if len(enough) else 1.0


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [subwords(x.as_py()) for x in batch.column("text")]
        at = [np.flatnonzero(x) for x in found]
        packed = [a.astype(np.uint16).tobytes() + x[a].tobytes() for a, x in zip(at, found)]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], ["lang", "shares"])


def fit_languages(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Train on ``text, lang`` rows; about ``per_language`` of them for each language, by hash of the text.

    Equal texts count once, so copies neither fill the sample nor reach the driver.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # One row per language, as the model has one column per language; texts stay where they are.
    sample = usable.join(F.broadcast(counts), "lang").where(place < F.lit(float(per_language)) / F.col("n")).select("text", "lang")
    rows = sample.mapInArrow(_sparse, "lang string, shares binary").distinct().collect()
    texts, labels = [], []
    for lang, packed in sorted((r.lang, bytes(r.shares)) for r in rows):
        if n := len(packed) // 6:
            texts.append((np.frombuffer(packed[: 2 * n], np.uint16).astype(np.int64), np.frombuffer(packed[2 * n :], np.float32)))
            labels.append(lang)
    if not texts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 1.0)
    return train(texts, labels)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred``, ``score`` and ``trusted``.

    Whole texts are read. A null text, or one without a letter, gives ``und``
    with score 0. ``trusted`` says that predictions with such a score were right
    in 99 of 100 rows kept out of training. Only the id and the text are read,
    so other columns and their names do not matter; repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(x.as_py()) for x in batch.column(1)]
            scores = np.array([s for _, s in found], np.float64)
            known = np.array([lang != UNKNOWN for lang, _ in found], bool)
            columns = [batch.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array(scores), pa.array(known & (scores >= model.trusted))]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "lang_pred", "score", "trusted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double, trusted boolean")

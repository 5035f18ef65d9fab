"""Toxicity of every text from a factorization machine over hashed terms.

The score of a text is a sum over the terms it holds, plus one product for
every pair of them: each term has a small vector, and the product of two vectors
is what the pair adds. An insult near a mentioned group can so weigh more than
the two do apart, which a sum of single weights cannot express. Only terms take part
whose share differs clearly between the two classes, or that do so together with
another term, so the length of a text does not add noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_hash import word_hashes

TERM_BITS = 24
TERMS = 1024
FACTORS = 8
# How many of the most frequent terms are looked at in pairs.
PAIRED = 1024


def terms(text: str | None) -> np.ndarray:
    """Hashed distinct words of a whole text and beginnings of its longer words, sorted."""
    return np.unique((word_hashes(text, 7) >> np.uint64(64 - TERM_BITS)).astype(np.uint32))


@dataclass
class ToxicityModel:
    """``known`` lists the terms in order; ``single`` and ``pair`` hold their weights and vectors."""

    known: np.ndarray
    bias: float
    single: np.ndarray
    pair: np.ndarray

    def score(self, found: np.ndarray) -> float:
        if not len(self.known):
            return float(_sigmoid(self.bias))
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        at = at[self.known[at] == found]
        v = self.pair[at]
        return float(_sigmoid(self.bias + self.single[at].sum() + 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray, most: int = TERMS, least_texts: int = 4) -> np.ndarray:
    """Terms whose share of texts differs most between the classes, by standard errors."""
    every, inverse = np.unique(np.concatenate(texts), return_inverse=True)
    label = np.repeat(toxic, [len(t) for t in texts])
    bad = np.bincount(inverse, weights=label, minlength=len(every))
    total = np.bincount(inverse, minlength=len(every))
    n1, n0 = max(toxic.sum(), 1), max((1 - toxic).sum(), 1)
    share = total / len(texts)
    spread = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-9
    z = np.abs(bad / n1 - (total - bad) / n0) / spread
    z[total < least_texts] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(every[best[z[best] > 4]])


def telling_pairs(texts: list[np.ndarray], toxic: np.ndarray, most: int = PAIRED, least_texts: int = 12) -> np.ndarray:
    """Frequent terms that matter in pairs: with both, texts are toxic more or less often than each term alone suggests.

    Each of the four kinds of texts, with both terms, one or none, must have
    ``least_texts``. Six standard errors leave hardly a chance hit among all pairs.
    """
    every, total = np.unique(np.concatenate(texts), return_counts=True)
    frequent = np.flatnonzero(total >= 2 * least_texts)
    known = np.sort(every[frequent[np.argsort(-total[frequent], kind="stable")[:most]]])
    held = np.stack([np.isin(known, t, assume_unique=True) for t in texts]).astype(np.float32)

    def cells(x: np.ndarray) -> np.ndarray:
        """Texts with both terms of each pair, only the first, only the second, and none."""
        both, single = x.T @ x, x.sum(0)
        return np.stack([both, single[:, None] - both, single[None] - both, len(x) - single[:, None] - single[None] + both])

    n, bad = cells(held), cells(held[toxic == 1])
    share = (bad + 0.5) / (n + 1)
    apart = share[0] - share[1] - share[2] + share[3]
    z = np.abs(apart) / np.sqrt((share * (1 - share) / np.maximum(n, 1)).sum(0))
    return known[((z > 6) & (n.min(0) >= least_texts)).any(1)]


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 160, rate: float = 0.3, shrink: float = 1e-4) -> ToxicityModel:
    """Fit on the terms of labelled texts by stochastic gradient descent with a rate per weight.

    The first half of the epochs fits single weights only: terms that mostly come
    together would otherwise leave each other nothing to say alone.
    """
    toxic = toxic.astype(np.float64)
    prior = float(np.log((toxic.sum() + 0.5) / ((1 - toxic).sum() + 0.5)))
    known = np.union1d(telling_terms(texts, toxic), telling_pairs(texts, toxic)) if sum(map(len, texts)) else np.zeros(0, np.uint32)
    rng = np.random.default_rng(11)
    w, v, b = np.zeros(len(known)), rng.normal(0, 0.05, (len(known), FACTORS)), prior
    if not len(known):
        return ToxicityModel(known, b, w, v)
    held = np.stack([np.isin(known, t, assume_unique=True) for t in texts]).astype(np.uint8)
    gw, gv, gb = np.full_like(w, 1e-8), np.full_like(v, 1e-8), 1e-8
    for epoch in range(epochs):
        paired = 2 * epoch >= epochs
        for part in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 256)):
            x = held[part].astype(np.float64)
            sums = x @ v * paired
            error = (_sigmoid(b + x @ w + 0.5 * (sums**2 - paired * (x @ v**2)).sum(1)) - toxic[part]) / len(part)
            dw = x.T @ error + shrink * w
            dv = paired * (x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * v + shrink * v)
            db = error.sum()
            gw, gv, gb = gw + dw**2, gv + dv**2, gb + db**2
            w, v, b = w - rate * dw / np.sqrt(gw), v - rate * dv / np.sqrt(gv), b - rate * db / np.sqrt(gb)
    return ToxicityModel(known, float(b), w, v)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [terms(x.as_py()).tobytes() for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "terms"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", most: int = 12_000) -> ToxicityModel:
    """Train on about ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1; null is no label). Equal
    texts count once, so a text with many copies does not speak for its words.
    """
    marked = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    marked = marked.where(place < float(most) / max(marked.count(), 1))
    sample = docs.select(id_col, "text").join(F.broadcast(marked), id_col).select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = sample.mapInArrow(_packed, "toxic int, terms binary").distinct().collect()
    rows = sorted((bytes(r.terms), r.toxic) for r in rows)
    return train([np.frombuffer(t, np.uint32) for t, _ in rows], np.array([y for _, y in rows], np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Whole texts are read. Null and empty texts get the score of a text without a
    known term. Repeated rows stay repeated; other columns are not looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(terms(x.as_py())) for x in batch.column(1)], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], [id_col, "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double, predicted int")

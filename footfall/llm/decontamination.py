"""Benchmark items that stand in documents, also with some words changed.

An item stands in a document if a passage turns into it by inserting, leaving
out or replacing at most a fifth of its words. CGK embedding walks over a window
of words with random steps, so that few edits leave much of two walks equal.
Samples of three places of a walk are the buckets in which windows of documents,
one from every word, meet windows of items. Pairs that meet are compared
exactly. Items too short for any change are looked up whole.

Each letter of a script without blanks counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.llm.text_hash import mix, run_hashes, word_hashes

LEAST_WORDS = 3
WALKS = 4
# Steps of a walk from which each of its samples takes its places: near ones for short items and many edits.
REACHES = (6, 8, 12, 20)
_AT_ONCE = 1 << 14
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def sampled_places(seed: int) -> list[np.ndarray]:
    """The places of each sample of one walk: three different steps in order."""
    rng = np.random.default_rng(seed)
    return [np.sort(rng.choice(reach, 3, replace=False)) for reach in REACHES]


def buckets(words: np.ndarray, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the windows that start at every word, for each sample of one CGK walk: starts and hashes.

    In each step the walk notes the word it stands on and, by a random bit that depends
    on step and word only, stays or goes on. It never leaves a zero, which ends a text.
    A sample counts only if the walk has moved on between its places, so that it holds three words of the text.
    """
    turns = np.where(words == 0, np.uint64(0), mix(words + mix(np.array([seed + 1], np.uint64))))
    samples = sampled_places(seed)
    noted = {int(step) for places in samples for step in places}
    for low in range(0, len(words), _AT_ONCE):
        at = np.arange(low, min(low + _AT_ONCE, len(words)))
        stood = {}
        for step in range(max(noted) + 1):
            if step in noted:
                stood[step] = at
            at = at + ((turns[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
        for number, (a, b, c) in enumerate(samples):
            a, b, c = stood[int(a)], stood[int(b)], stood[int(c)]
            told = np.flatnonzero((a < b) & (b < c) & (words[c] != 0))
            hashes = words[a[told]] * _ODD[0] + words[b[told]] * _ODD[1] + words[c[told]] * _ODD[2]
            yield told + low, mix(hashes + np.uint64(seed * len(samples) + number))


def edits(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Fewest word changes that turn some passage of ``words`` into ``item``; for each row, if there are several."""
    steps = np.arange(words.shape[-1] + 1)
    row = np.zeros((*words.shape[:-1], len(steps)), np.int64)
    for i, word in enumerate(item):
        new = np.empty_like(row)
        new[..., 0] = i + 1
        new[..., 1:] = np.minimum(row[..., 1:] + 1, row[..., :-1] + (words != word))
        row = np.minimum.accumulate(new - steps, axis=-1) + steps
    return row.min(axis=-1)


def words_of(text: str | None) -> np.ndarray:
    return word_hashes(text, split_unspaced=True)


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with a zero after each text, and where each text starts."""
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    out = np.zeros(starts[-1], np.uint64)
    for start, words in zip(starts, texts):
        out[start : start + len(words)] = words
    return out, starts


class Places:
    """Where each hash occurs, for looking up many hashes of which few are known."""

    def __init__(self, hashes: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order].astype(np.int32)
        self.shift = np.uint64(64 - min(max(len(hashes).bit_length() + 4, 16), 26))
        self.known = np.zeros(1 << (64 - int(self.shift)), bool)
        self.known[hashes >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a row of ``hashes`` and a place with the same hash."""
        rows = np.flatnonzero(self.known[hashes >> self.shift])
        low, high = (np.searchsorted(self.hashes, hashes[rows], side) for side in ("left", "right"))
        n = high - low
        return np.repeat(rows, n), self.places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]


@dataclass
class Benchmark:
    """Items by position, with the buckets of their windows and the hashes of those looked up whole."""

    ids: list
    items: list[np.ndarray]
    share: float = 0.2
    whole: dict[int, Places] = field(default_factory=dict)
    sampled: Places | None = None

    def __post_init__(self) -> None:
        words, self.starts = joined([item if self.allowed(item) else item[:0] for item in self.items])
        found = [bucket for seed in range(WALKS) for bucket in buckets(words, seed)]
        if found:
            self.sampled = Places(np.concatenate([h for _, h in found]), np.concatenate([at for at, _ in found]))
        for size in {len(item) for item in self.items if not self.allowed(item)}:
            same = [i for i, item in enumerate(self.items) if len(item) == size]
            self.whole[size] = Places(np.concatenate([run_hashes(self.items[i], size) for i in same]), np.array(same))

    def allowed(self, item: np.ndarray) -> int:
        return int(self.share * len(item))

    def find(self, text: str | None) -> dict[int, int]:
        """Positions of the items that stand in a whole text, with their number of changed words."""
        return self.find_all([text])[0]

    def find_all(self, texts: list[str | None]) -> list[dict[int, int]]:
        """``find`` for many texts at once."""
        words, starts = joined([words_of(text) for text in texts])
        found: list[dict[int, int]] = [{} for _ in texts]
        for size, places in self.whole.items():
            at, items = places.find(run_hashes(words, size))
            for text, item in zip(np.searchsorted(starts, at, "right") - 1, items):
                found[text][int(item)] = 0
        if self.sampled is None:
            return found
        met = [np.zeros((0, 3), np.int64)]
        for seed in range(WALKS):
            for at, hashes in buckets(words, seed):
                rows, places = self.sampled.find(hashes)
                items = np.searchsorted(self.starts, places, "right") - 1
                # A window may begin before its text, but is known by a place inside it.
                met.append(np.stack([items, at[rows], at[rows] - (places - self.starts[items])], axis=1))
        met = np.concatenate(met)
        met = met[np.argsort(met[:, 0], kind="stable")]
        cuts = np.flatnonzero(np.diff(met[:, 0])) + 1
        for group in np.split(met, cuts) if len(met) else []:
            texts_met = np.searchsorted(starts, group[:, 1], "right") - 1
            for text, edited in self._least_edits(self.items[group[0, 0]], texts_met, group[:, 2], words, starts).items():
                found[text][int(group[0, 0])] = edited
        return found

    def _least_edits(self, item: np.ndarray, texts: np.ndarray, windows: np.ndarray, words: np.ndarray, starts: np.ndarray) -> dict[int, int]:
        """Fewest edits, if allowed, of a passage near any window of each text, by text."""
        allowed, ordered = self.allowed(item), np.sort(item)
        least: dict[int, int] = {}
        # Windows that start close together are compared as one passage.
        step = allowed + 1
        near = np.unique(np.stack([texts, windows // step * step], axis=1), axis=0)
        for part in range(0, len(near), 4096):
            text, low = near[part : part + 4096].T
            low = low - allowed
            high = np.minimum(low + len(item) + 3 * allowed + 1, starts[text + 1] - 1)
            low = np.maximum(low, starts[text])
            at = low[:, None] + np.arange(len(item) + 3 * allowed + 1)
            passages = np.where(at < high[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))
            shared = ordered[np.minimum(np.searchsorted(ordered, passages), len(item) - 1)] == passages
            close = np.flatnonzero(shared.sum(axis=1) >= len(item) - allowed)
            for k, found in zip(text[close].tolist(), edits(item, passages[close]).tolist()):
                if found <= allowed:
                    least[k] = min(found, least.get(k, found))
        return least


def texts_at_once(column: pa.Array, most: int = 1 << 22) -> Iterator[list[str | None]]:
    """The texts of a column in runs of about ``most`` bytes."""
    run, held = [], 0
    for text in column:
        run.append(text.as_py())
        held += len(run[-1] or "")
        if held >= most:
            yield run
            run, held = [], 0
    if run:
        yield run


def load_benchmarks(items: DataFrame, share: float = 0.2, most_chars: int = 2_000_000) -> Iterator[Benchmark]:
    """The items of ``item_id, text``, in parts of about ``most_chars`` characters that each fit a task.

    Parts are small because every word of an item stands in several buckets.
    Items of fewer than three words are left out: so short a phrase stands in many
    texts by chance. Those of three or four are looked for unchanged. Documents are
    read once for each part.
    """
    usable = items.where("text IS NOT NULL").select("item_id", "text")
    parts = 1 + (usable.agg(F.sum(F.length("text"))).first()[0] or 0) // most_chars
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        known = [(r.item_id, words) for r in rows if len(words := words_of(r.text)) >= LEAST_WORDS]
        yield Benchmark([i for i, _ in known], [w for _, w in known], share)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and item that stands in it: ``id_col``, ``item_id`` and ``edits``.

    Whole texts are searched. Documents without an item, null and empty texts
    give no row. Repeated documents and items give a row each; other columns are
    not looked at.
    """
    items_type = to_arrow_schema(items.select("item_id").schema).field(0).type
    id_kind, item_kind = docs.schema[id_col].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def search(known: Benchmark):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [hits for texts in texts_at_once(batch.column(1)) for hits in known.find_all(texts)]
                found = [(row, *hit) for row, items in enumerate(hits) for hit in items.items()]
                ids = pa.array([known.ids[item] for _, item, _ in found], items_type)
                at = pa.array([row for row, _, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), ids, pa.array([n for *_, n in found], pa.int32())], [id_col, "item_id", "edits"])

        return run

    texts, out = docs.select(id_col, text_col), None
    for known in load_benchmarks(items):
        found = texts.mapInArrow(search(known), f"`{id_col}` {id_kind}, item_id {item_kind}, edits int")
        out = found if out is None else out.union(found)
    return out


def keep_unleaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged and with all their columns, in whose ``text`` no item stands."""

    def clean(known: Benchmark):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [hits for texts in texts_at_once(batch.column("text")) for hits in known.find_all(texts)]
                yield batch.filter(pa.array([not items for items in hits], pa.bool_()))

        return run

    for known in load_benchmarks(items):
        docs = docs.mapInArrow(clean(known), docs.schema)
    return docs

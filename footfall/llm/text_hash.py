"""Hashes of all words of a text at once, in numpy.

A word is a run of letters or digits, lower-cased. Every word of a text is
hashed from one running sum over its characters, so the cost does not depend
on how long the words are and no word list is kept.
"""

from __future__ import annotations

import functools
import sys
import zlib

import numpy as np

# Letters of scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, kana, ideographs.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.cache
def _letters_and_digits() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: is it a letter, is it a letter or digit."""
    points = [chr(i) for i in range(sys.maxunicode + 1)]
    letters = np.fromiter((c.isalpha() for c in points), bool, len(points))
    return letters, np.fromiter((c.isalnum() for c in points), bool, len(points))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text comes."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(2 * len(cls.up), n, 1 << 16)
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            back = np.full(size, _BASE_INVERSE, np.uint64)
            back[0] = 1
            cls.up, cls.down = np.cumprod(steps), np.cumprod(back)
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finisher of the public SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def is_letter(codes: np.ndarray) -> np.ndarray:
    return _letters_and_digits()[0][codes]


def word_spans(codes: np.ndarray, split_unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word.

    With ``split_unspaced``, each letter of a script without blanks is a word, where a
    whole sentence would otherwise be one.
    """
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = _letters_and_digits()[1][codes]
    if split_unspaced and len(codes) and codes.max() >= _UNSPACED[0][0]:
        alone = np.zeros(len(codes) + 2, bool)
        for low, high in _UNSPACED:
            alone[1:-1] |= (codes >= low) & (codes <= high)
        if alone.any():
            parted = (inside[1:] != inside[:-1]) | alone[1:] | alone[:-1]
            return np.flatnonzero(parted & (inside[1:] == 1)), np.flatnonzero(parted & (inside[:-1] == 1))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None, *beginnings: int, split_unspaced: bool = False) -> np.ndarray:
    """One 64-bit hash per word, in order; empty for a null text or one without words.

    Each length in ``beginnings`` adds the hashes of the first so many characters
    of every longer word. ``split_unspaced`` is that of ``word_spans``.
    """
    if not text:
        return np.zeros(0, np.uint64)
    codes = code_points(text.lower())
    starts, ends = word_spans(codes, split_unspaced)
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.first(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes.astype(np.uint64) * up[:-1], out=sums[1:])
    spans = [(starts, ends)]
    for size in beginnings:
        longer = starts[ends - starts > size]
        spans.append((longer, longer + size))
    found = [mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)) for a, b in spans]
    return np.concatenate(found) if beginnings else found[0]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mix(total)


def row_share(key: object, folds: int) -> int:
    """Fold of a row by the CRC-32 of its key's text, the same everywhere."""
    return zlib.crc32(str(key).encode("utf-8")) % folds

"""Whole texts as NumPy arrays of code points, and hashes of their words and n-grams.

Tasks hash a text with a few array operations instead of a Python loop over its
words. Hashes are equal in every process, so they can be shuffled and joined.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def codes(text: str | None) -> np.ndarray:
    """The code points of ``text``; null is empty."""
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any bits of the result can be used."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


@functools.cache
def _word_table() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), dtype=bool, count=0x110000)


def is_word(c: np.ndarray) -> np.ndarray:
    """Which code points are letters or digits."""
    return _word_table()[c]


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _BASE, dtype=np.uint64), dtype=np.uint64)


def word_spans(c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of letters and digits."""
    inside = np.zeros(len(c) + 2, dtype=np.int8)
    inside[1:-1] = is_word(c)
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def span_hashes(c: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the characters of each span; spans are in order, not empty and don't overlap."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    longest = 1 << max(6, int(lengths.max() - 1).bit_length())
    chars = c[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(chars * _powers(longest)[place], first))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-case words of ``text``, in order."""
    c = codes((text or "").lower())
    return span_hashes(c, *word_spans(c))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words.

    A text with fewer words has one shingle of them all, one without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + len(total)]
    return np.unique(mix(total + np.uint64(size)))


def grams(c: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket numbers below ``2**bits`` of every ``size`` consecutive code points."""
    if len(c) < size:
        return np.empty(0, dtype=np.int64)
    total = np.full(len(c) - size + 1, size, dtype=np.uint32)
    for k in range(size):
        total = total * np.uint32(0x01000193) + c[k : k + len(total)]
    total = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (total >> np.uint32(32 - bits)).astype(np.int64)

"""Words of UTF-8 texts as numbers, found with array operations instead of a Python loop over the words."""

from __future__ import annotations

import numpy as np

from vecframe.llm.chars import mix

# A word of at most this many bytes fits into two integers together with its length, and so is told apart exactly.
SHORT = 15


def spans(text: bytes, breaks: bytes = b" ") -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are none of ``breaks``."""
    c = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(c) + 2, bool)
    inside[1:-1] = c != breaks[0]
    for b in breaks[1:]:
        inside[1:-1] &= c != b
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _first(n: np.ndarray) -> np.ndarray:
    """Masks for the first ``n`` of eight bytes."""
    return np.where(n >= 8, np.uint64(0xFFFFFFFFFFFFFFFF), (np.uint64(1) << (n.astype(np.uint64) << np.uint64(3))) - np.uint64(1))


class Vocabulary:
    """Numbers words from 1 on in the order in which they are met; ``words`` leads back from a number to its word."""

    def __init__(self, slots: int = 20):
        self.words: list[bytes] = [b""]
        self._number: dict[bytes, int] = {}
        # Short words that were met lately, each in the slot of its hash; there are two to the power of ``slots``.
        self._seen = np.zeros((2, 1 << slots), np.uint64)
        self._at = np.zeros(1 << slots, np.int64)
        self._shift = np.uint64(64 - slots)

    def numbers(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word ``text[start:end]``; no word is empty."""
        size = ends - starts
        eight = np.ndarray((len(text) + 9,), "<u8", text + bytes(16), strides=(1,))  # the eight bytes from each place on
        head = eight[starts] & _first(size)
        tail = eight[starts + 8] & _first(np.clip(size - 8, 0, 7)) | np.minimum(size, 255).astype(np.uint64) << np.uint64(56)
        slot = (mix(head ^ tail * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)
        out = self._at[slot]
        rest = np.flatnonzero((self._seen[0][slot] != head) | (self._seen[1][slot] != tail) | (size > SHORT))
        numbers, known, words = [], self._number, self.words
        for a, b in zip(starts[rest].tolist(), ends[rest].tolist()):
            word = text[a:b]
            number = known.get(word)
            if number is None:
                number = known[word] = len(words)
                words.append(word)
            numbers.append(number)
        out[rest] = numbers
        slot = slot[rest]
        self._seen[0][slot], self._seen[1][slot], self._at[slot] = head[rest], tail[rest], out[rest]
        return out

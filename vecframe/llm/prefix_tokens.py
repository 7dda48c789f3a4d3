"""Exact token counts of every prefix of a text, by dynamic programming.

For a byte-pair vocabulary, the tokens of a prefix are those of a shorter prefix and one last token,
the only one that can stand beside the token before it. So one pass over a text gives the count of
each prefix, and any question about budgets or truncation is a look-up. No piece of the vocabulary
runs from one word into the next, so words are counted once and their counts added up.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.chars import codes, mix
from vecframe.llm.rows import add_columns

SPACE = "▁"
# Stands in no vocabulary; pieces behind it are encoded as if nothing preceded them.
_APART = "\ue000"
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Remembered word counts, longest word of a shared table, and characters that are counted in one go.
REMEMBERED, SHORT, PORTION = 800_000, 40, 1_000_000
_UNKNOWN = -1
_SLOTS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(63, _BASE)), dtype=np.uint64)


class PrefixCounter:
    """Counts tokens of a SentencePiece byte-pair model with byte fallback and no other normalisation."""

    def __init__(self, path: str):
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(m.get_piece_size())
        self.pieces = {m.id_to_piece(i): i for i in ids if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))}
        if not any(map(m.is_byte, ids)) or m.normalize("ﬁ  Á ") != f"{SPACE}ﬁ{SPACE * 2}Á{SPACE}":
            raise ValueError("the model must fall back to bytes and keep its input as it is")
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the model joins words into pieces")
        self.longest, self.apart = max(map(len, self.pieces)), len(m.encode(_APART))
        names = list(self.pieces)
        self.hashes = np.append(np.array([self._prefix_hashes(codes(p)[:, None])[-1, 0] for p in names], np.uint64), np.uint64(0))
        self.of_hash = np.array([*self.pieces.values(), 0], np.int64)
        # Each piece's place by two hashes: those that find the first table's slot taken are in the second.
        self.slots = np.full((2, 1 << 20), len(names), np.int32)
        first = (self.hashes[:-1] * _SLOTS[0]) >> np.uint64(44)
        kept = np.unique(first, return_index=True)[1]
        rest = np.setdiff1d(np.arange(len(names)), kept)
        self.slots[0, first[kept]] = kept
        self.slots[1, (self.hashes[rest] * _SLOTS[1]) >> np.uint64(44)] = rest
        assert (self._find(self.hashes[:-1]) == np.arange(len(names))).all(), "two pieces share both places"
        self.name = {i: p for p, i in self.pieces.items()}
        # Pairs that were tested, each in the slot of its hash.
        self.pair, self.fits = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)
        self.words: dict[str, int] = {}

    @staticmethod
    def _prefix_hashes(c: np.ndarray) -> np.ndarray:
        """Hashes of the prefixes of texts; each text is a column."""
        out = np.zeros((len(c) + 1, c.shape[1]), np.uint64)
        for i in range(len(c)):
            out[i + 1] = out[i] * _BASE + c[i] + np.uint64(1)
        return out

    def _find(self, found: np.ndarray) -> np.ndarray:
        """Which piece has each hash; one more than the last for those of no piece."""
        at = self.slots[0][(found * _SLOTS[0]) >> np.uint64(44)]
        other = np.flatnonzero(self.hashes[at] != found)
        if len(other):
            taken = other[at[other] < len(self.hashes) - 1]
            at[other] = len(self.hashes) - 1
            second = self.slots[1][(found[taken] * _SLOTS[1]) >> np.uint64(44)]
            at[taken] = np.where(self.hashes[second] == found[taken], second, len(self.hashes) - 1)
        return at

    def _beside(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether the model leaves each pair of tokens as it is when it encodes their text."""
        key = before * (1 << 20) + after
        slot = (mix(key.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
        new = np.unique(key[self.pair[slot] != key])
        known = self.pair[slot] == key
        out = self.fits[slot]
        if len(new):
            pairs = [(int(k) >> 20, int(k) & 0xFFFFF) for k in new]
            encoded = self.model.encode([_APART + self.name[a] + self.name[b] for a, b in pairs], num_threads=1)
            fits = np.array([e[self.apart :] == [a, b] for e, (a, b) in zip(encoded, pairs)])
            place = (mix(new.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
            self.pair[place], self.fits[place] = new, fits
            out[~known] = fits[np.searchsorted(new, key[~known])]
        return out

    def _table(self, words: list[str]) -> np.ndarray:
        """Token counts of every prefix of short, sorted words; each word is a column.

        Words that begin alike stand together, and what they share is worked out once.
        """
        size = np.array([len(w) for w in words])
        c = np.zeros((len(words), int(size.max())), np.uint64)
        c[np.arange(c.shape[1]) < size[:, None]] = codes("".join(words))
        c = np.ascontiguousarray(c.T)
        sums = self._prefix_hashes(c)
        count, last = np.zeros(sums.shape, np.int32), np.full(sums.shape, _UNKNOWN, np.int32)
        place, alike = np.arange(len(words)), np.ones(len(words), bool)
        alike[0] = False
        for end in range(1, len(sums)):
            # Alike only as far as both words reach: a missing character is not U+0000.
            reach = size >= end
            alike[1:] &= (c[end - 1, 1:] == c[end - 1, :-1]) & reach[1:] & reach[:-1]
            left = np.flatnonzero(~alike & (size >= end))
            for length in range(min(end, self.longest), 0, -1):
                at = self._find(sums[end][left] - sums[end - length][left] * _POWERS[length])
                there = np.flatnonzero(at < len(self.hashes) - 1)
                if not len(there):
                    continue
                rows, token = left[there], self.of_hash[at[there]]
                before = last[end - length][rows].astype(np.int64)
                ok = before == _UNKNOWN
                if not ok.all():
                    ok[~ok] = self._beside(before[~ok], token[~ok])
                last[end, rows[ok]], count[end, rows[ok]] = token[ok], count[end - length][rows[ok]] + 1
                open_ = np.ones(len(left), bool)
                open_[there[ok]] = False
                left = left[open_]
                if not len(left):
                    break
            if len(left):  # a character without a piece is written as its bytes
                char = c[end - 1][left]
                count[end, left] = count[end - 1][left] + 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
            first = np.maximum.accumulate(np.where(alike, 0, place))
            last[end], count[end] = last[end][first], count[end][first]
        return count

    def _long_word(self, word: str) -> np.ndarray:
        """The same for one long word, without a table as wide as the word for others."""
        count, last, beside = np.zeros(len(word) + 1, np.int64), [_UNKNOWN] * (len(word) + 1), {}
        for end in range(1, len(word) + 1):
            for length in range(min(end, self.longest), 0, -1):
                token = self.pieces.get(word[end - length : end])
                if token is None:
                    continue
                before = last[end - length]
                if before != _UNKNOWN and (before, token) not in beside:
                    text = _APART + self.name[before] + self.name[token]
                    beside[before, token] = self.model.encode(text)[self.apart :] == [before, token]
                if before == _UNKNOWN or beside[before, token]:
                    last[end], count[end] = token, count[end - length] + 1
                    break
            else:
                count[end] = count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
        return count

    def _word(self, word: str) -> np.ndarray:
        return self._long_word(word) if len(word) > SHORT else self._table([word])[:, 0]

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = [w for w in words if w not in self.words]
        short = sorted(w for w in new if len(w) <= SHORT)
        for i in range(0, len(short), 50_000):
            part = short[i : i + 50_000]
            self.words.update(zip(part, self._table(part)[[len(w) for w in part], np.arange(len(part))].tolist()))
        self.words.update((w, int(self._long_word(w)[-1])) for w in new if len(w) > SHORT)

    def word_ends(self, texts: list[str | None]) -> Iterator[tuple[list[str], np.ndarray]]:
        """The words of each text and the token count of the prefix that ends with each."""
        part: list[list[str]] = []
        held = 0
        for i, text in enumerate(texts):
            part.append(_words(text))
            held += len(text or "")
            if held > PORTION or i == len(texts) - 1:
                self._learn(set().union(*part))
                for words in part:
                    # A portion larger than the memory can't be, so each word is known here.
                    yield words, np.cumsum(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
                part, held = [], 0

    def prefixes(self, text: str | None) -> np.ndarray:
        """``n[i]`` is the number of tokens of the text's first ``i`` characters."""
        out, total = [np.zeros(1, np.int64)], 0
        for k, word in enumerate(_words(text)):
            own = self._word(word)[1:] + total
            total = int(own[-1])
            out.append(own if k else own[1:])  # the mark before the first word is no character of the text
        return np.concatenate(out)

    def fitting(self, words: list[str], ends: np.ndarray, budget: int) -> int:
        """How many characters of a text fit into ``budget`` tokens, given its counted words."""
        k = int(np.searchsorted(ends, budget, side="right"))
        chars = sum(map(len, words[:k]))
        if k < len(words):
            chars += int(np.flatnonzero(self._word(words[k]) + (ends[k - 1] if k else 0) <= budget)[-1])
        return max(0, chars - 1)


def _words(text: str | None) -> list[str]:
    """Words with the marks for the spaces before them; one mark stands before every text that is not empty."""
    return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)) if text else []


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, model: str, budget: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` of every row's whole text.

    ``model`` is the path of a SentencePiece model that all executors can read. Null texts count as empty
    ones. ``fitting_chars`` is the length of the longest prefix with at most ``budget`` tokens.
    """

    def compute(texts: list[str | None]) -> list:
        own, tokens, fitting = counter(model), [], []
        for text, (words, ends) in zip(texts, own.word_ends(texts)):
            tokens.append(int(ends[-1]) if len(ends) else 0)
            fitting.append(len(text or "") if tokens[-1] <= budget else own.fitting(words, ends, budget))
        return [tokens, fitting]

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = add_columns(docs.select("doc_id", size.alias("n_bytes"), "text"), {"n_tokens": "long", "fitting_chars": "long"}, compute, ["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"), "fitting_chars")

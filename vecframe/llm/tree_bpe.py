"""Byte-pair encoding of long texts by tree concatenation, with exact results.

A long text is halved until the pieces are short, the pieces of many texts are encoded together,
and neighbours are put together again from the leaves up. A cut may have fallen into a
word. Then a window around the join is encoded anew and grows until it agrees with the tokens on both
sides; byte-pair merges are local, so everything beyond the agreement is what the whole text would give.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers

from vecframe.llm.rows import add_columns

# Characters of a leaf, of a word that is encoded whole at a join, and of the first window in a longer one.
LEAF, WHOLE, WINDOW = 4096, 64, 32
# Remembered words, and characters of texts whose leaves are encoded together.
REMEMBERED, PORTION = 350_000, 1_000_000


# Tokens of a stretch of text between spaces: their number, ids and pieces, each joined by one space. Plain
# tuples of such values cost the garbage collector nothing, and a task remembers many.
Word = tuple[int, str, str]


class Encoded(NamedTuple):
    """A piece of text: its first and last stretch as text, and the tokens of all stretches."""

    first: str
    last: str
    words: list[Word]


class TreeEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` for byte-level BPE that drops spaces."""

    def __init__(self, path: str):
        self.whole, self.bare = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for t in (self.whole, self.bare):
            t.no_padding()
            t.no_truncation()
        self.bare.normalizer = normalizers.Sequence([])
        self.suffix = self.whole.model.end_of_word_suffix or ""
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        if self._ids("a b") != self._ids("a") + self._ids("b") or any(" " in t for t in self.special):
            raise ValueError("the tokenizer must drop the spaces between words")
        self.words: dict[str, Word] = {"": (0, "", "")}
        self.older: dict[str, Word] = {}  # the generation before, from which words in use are taken over

    def _ids(self, text: str) -> list[int]:
        return self.whole.encode(text, add_special_tokens=False).ids

    @staticmethod
    def _word(encoding) -> Word:
        return (len(encoding.ids), " ".join(map(str, encoding.ids)), " ".join(encoding.tokens))

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > REMEMBERED:
            self.words, self.older = {"": self.words[""]}, self.words
        new = []
        for w in words - self.words.keys():
            if (known := self.older.get(w)) is None:
                new.append(w)
            else:
                self.words[w] = known
        # Spaces separate words for the tokenizer too, so many words go through it as one text.
        parts = [new[i : i + 1000] for i in range(0, len(new), 1000)]
        for part, found in zip(parts, self.whole.encode_batch([" ".join(p) for p in parts], add_special_tokens=False)):
            ends = np.cumsum([len(w) + 1 for w in part])
            cuts = np.searchsorted(np.array([start for start, _ in found.offsets], np.int64), ends).tolist()
            ids, pieces, i = list(map(str, found.ids)), found.tokens, 0
            for word, j in zip(part, cuts):
                self.words[word] = (j - i, " ".join(ids[i:j]), " ".join(pieces[i:j]))
                i = j

    def _leaves(self, text: str) -> list[list[str]]:
        """Halve the text until each part has at most ``LEAF`` characters; a part is its stretches."""
        if len(text) <= LEAF:
            return [text.split(" ")]
        half = len(text) // 2
        return self._leaves(text[:half]) + self._leaves(text[half:])

    def _grown(self, a: str, b: str, left: Word, right: Word) -> Word:
        """The tokens of ``a + b`` from those of both, by windows around the join that grow until they agree."""
        norm = (self.whole.normalizer or self.bare.normalizer).normalize_str
        na, nb = norm(a), norm(b)
        bytes_ = (na + nb).encode()
        middle = len(na.encode())
        sides = [(list(map(int, w[1].split())), [len(p.removesuffix(self.suffix)) for p in w[2].split()]) for w in (left, right)]
        (a_ids, a_size), (b_ids, b_size) = sides
        # Apostrophes split words by what precedes them, and special tokens aren't cut: such words are encoded whole.
        plain = norm(a + b) == na + nb and "'" not in na + nb and not any(t in a + b for t in self.special)
        if plain and sum(a_size) == middle and sum(b_size) == len(bytes_) - middle:
            a_start = np.cumsum([0, *a_size[:-1]])
            b_start = middle + np.cumsum([0, *b_size[:-1]])
            right_at = {int(s): k for k, s in enumerate(b_start[:-1])}  # the last token may differ within a longer text
            window = WINDOW
            while window < len(bytes_):
                i = int(np.searchsorted(a_start, middle - window, side="right")) - 1 if window < middle else 0
                start, end = int(a_start[i]), min(len(bytes_), middle + window)
                try:
                    own = self.bare.encode(bytes_[start:end].decode(), add_special_tokens=False)
                except UnicodeDecodeError:  # an edge within a character
                    window += 1
                    continue
                agrees = i == 0 or i < len(a_ids) - 1 and own.ids[:1] == a_ids[i : i + 1]
                at = start
                for k, (token, piece) in enumerate(zip(own.ids[:-1], own.tokens)):
                    if agrees and (j := right_at.get(at)) is not None and b_ids[j] == token and k:
                        ids = a_ids[:i] + own.ids[:k] + b_ids[j:]
                        return (len(ids), " ".join(map(str, ids)), " ".join(map(self.whole.id_to_token, ids)))
                    at += len(piece.removesuffix(self.suffix))
                window *= 2
        return self._word(self.whole.encode(a + b, add_special_tokens=False))

    def _join(self, a: Encoded, b: Encoded) -> Encoded:
        text = a.last + b.first
        if not a.last or not b.first:  # the cut fell on a space, or nothing is beside it
            word = b.words[0] if not a.last else a.words[-1]
        elif len(text) <= WHOLE:
            word = self.words.get(text) or self._word(self.whole.encode(text, add_special_tokens=False))
        else:
            word = self._grown(a.last, b.first, a.words[-1], b.words[0])
        return Encoded(text if len(a.words) == 1 else a.first, text if len(b.words) == 1 else b.last, a.words[:-1] + [word] + b.words[1:])

    def encode(self, texts: list[str | None]) -> Iterator[list[Word]]:
        """The tokens of each text, stretch by stretch; null texts are empty."""
        part: list[list[list[str]]] = []
        held = 0
        for i, text in enumerate(texts):
            part.append(self._leaves((text or "").replace("\n", " ")))
            held += len(text or "")
            if held > PORTION or i == len(texts) - 1:
                self._learn({w for leaves in part for leaf in leaves for w in leaf})
                for leaves in part:
                    level = [Encoded(leaf[0], leaf[-1], list(map(self.words.__getitem__, leaf))) for leaf in leaves]
                    while len(level) > 1:
                        level = [self._join(*level[k : k + 2]) if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
                    yield level[0].words
                part, held = [], 0

    def decode(self, words: list[Word]) -> str:
        """The text of the tokens, special ones included, as ``Tokenizer.decode`` gives it."""
        if self.whole.decoder is None:
            return " ".join([w[2] for w in words if w[0]])
        return self.whole.decode([int(i) for w in words for i in w[1].split()], skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TreeEncoder:
    return TreeEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row's whole text; null texts have no tokens.

    ``tokenizer`` is the path of a tokenizer file that all executors can read.
    """

    def compute(texts: list[str | None]) -> list:
        own = encoder(tokenizer)
        found = [([int(i) for w in words for i in w[1].split()], own.decode(words)) for words in own.encode(texts)]
        return [[ids for ids, _ in found], [text for _, text in found]]

    return add_columns(docs.select("doc_id", "text"), {"ids": "array<int>", "decoded": "string"}, compute)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 of the ids and of the decoded text, to compare encodings of a corpus.

    The ids are hashed as decimal numbers joined by one space; null texts have no tokens.
    """

    def compute(texts: list[str | None]) -> list:
        own, digest = encoder(tokenizer), lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
        rows = [(sum([w[0] for w in words]), digest(" ".join([w[1] for w in words if w[0]])), digest(own.decode(words))) for words in own.encode(texts)]
        return list(zip(*rows))

    return add_columns(docs.select("doc_id", "text"), {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, compute)

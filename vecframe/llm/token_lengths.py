"""Token counts of whole texts, with every distinct word encoded once.

No piece of the vocabulary runs from one word into the next, so a text has as many tokens as its
words together. A word here includes the spaces before it.
"""

from __future__ import annotations

import functools

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.rows import add_columns
from vecframe.llm.words import Vocabulary

# Words that a task remembers, and bytes of texts that it works on at once.
REMEMBERED, PORTION = 600_000, 1_000_000
_MARK = "▁".encode()


class WordCounter:
    """Counts tokens of a SentencePiece model that keeps its input as it is and words apart."""

    def __init__(self, path: str):
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        if m.normalize("ﬁ  Á ") != "▁ﬁ▁▁Á▁" or any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model must keep its input as it is and join no words into pieces")
        self._forget()

    def _forget(self) -> None:
        self.words, self.size = Vocabulary(), np.zeros(1, np.int64)

    def _portion(self, texts: list[bytes]) -> np.ndarray:
        if len(self.size) > REMEMBERED:
            self._forget()
        # The model puts one space before every text.
        whole = b"".join([b" " + t for t in texts])
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        space = np.frombuffer(whole, np.uint8) == 32
        first = space & ~np.append(False, space[:-1])
        first[begins] = True
        # A text that begins with spaces has them in its first word, as has the space put before it.
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(whole))
        numbers = np.concatenate([self.words.numbers(whole, starts[i : i + 100_000], ends[i : i + 100_000]) for i in range(0, len(starts), 100_000)])
        new = self.words.words[len(self.size) :]
        found = self.model.encode([w[1:].decode("utf-8", "replace") for w in new], num_threads=1)
        # A single space is a token within a text, though the model gives an empty text none.
        self.size = np.append(self.size, [len(f) or 1 for f in found]).astype(np.int64)
        counts = np.add.reduceat(self.size[numbers], np.searchsorted(starts, begins))
        return np.where([len(t) > 0 for t in texts], counts, 0)

    def counts(self, texts: list[bytes | None]) -> np.ndarray:
        """Tokens of each text; null texts have none."""
        found, part, held = [np.zeros(0, np.int64)], [], 0
        for i, text in enumerate(texts):
            part.append((text or b"").replace(_MARK, b" "))  # the model takes its own mark for a space
            held += len(part[-1])
            if held > PORTION or i == len(texts) - 1:
                found.append(self._portion(part))
                part, held = [], 0
        return np.concatenate(found)


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> WordCounter:
    return WordCounter(path)


def token_lengths(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``length``, the number of tokens of every row's whole text; null texts have none.

    ``model`` is the path of a SentencePiece model that all executors can read.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return add_columns(texts, {"length": "long"}, lambda texts: [_counter(model).counts(texts)])

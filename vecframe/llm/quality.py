"""Quality classifier: learned vectors of hashed words and n-grams, averaged per document.

Every word, pair of words and run of three characters falls into a bucket with a
vector. A document is the mean of its vectors; a softmax over a linear layer gives the
probability that it is worth keeping. Vectors and layer are fitted together by stochastic
gradient descent. The fitted model is linear in the mean, so scoring needs one number per
bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from vecframe.llm.chars import codes, grams, mix, span_hashes, word_spans
from vecframe.llm.rows import add_columns
from vecframe.llm.samples import labelled_texts

BITS = 17
SIZE = 8
# Texts of the fitting sample; the sample is read to the driver.
TRAINING_TEXTS = 6_000
EPOCHS = 6
# A pair of equal words has one bucket of its own, whatever the word: repetition itself is a sign.
_REPEATED = 1


def features(text: str | None) -> np.ndarray:
    """Buckets of the words, word pairs and character trigrams of a text, with repeats."""
    c = codes(text)
    words = span_hashes(c, *word_spans(c))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - BITS)
    pairs[words[:-1] == words[1:]] = _REPEATED
    return np.concatenate([(words >> np.uint64(64 - BITS)).astype(np.int64), pairs.astype(np.int64), grams(c, 3, BITS)])


class QualityModel:
    """One number per bucket and an offset; ``score`` is the softmax output for label 1."""

    def __init__(self, weights: np.ndarray, offset: float):
        self.weights, self.offset = weights, offset

    def score(self, text: str | None) -> float:
        f = features(text)
        margin = self.offset + (float(self.weights[f].mean()) if len(f) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = 1.0, seed: int = 1) -> QualityModel:
    """Fit the vectors; with fewer than two classes the score is the share of label 1."""
    y = np.asarray(labels, dtype=np.int64)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0 if not len(y) else 4.0 * (2 * float(y[0]) - 1))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (1 << BITS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((SIZE, 2), np.float32), np.log(np.bincount(y, minlength=2) / len(y)).astype(np.float32)
    counted = []
    for text in texts:
        found, count = np.unique(features(text), return_counts=True)
        counted.append((found.astype(np.int32), (count / max(1, count.sum())).astype(np.float32)))
    for step, at in enumerate(np.concatenate([rng.permutation(len(y)) for _ in range(epochs)])):
        found, share = counted[at]
        pace = np.float32(rate * (1 - step / (epochs * len(y))))
        own = vectors[found]
        mean = share @ own
        out = mean @ layer + bias
        out = np.exp(out - out.max())
        error = out / out.sum()
        error[y[at]] -= 1
        back = layer @ error
        layer -= pace * np.outer(mean, error)
        bias -= np.float32(0.05) * pace * error
        # Shares of a document sum to 1; dividing by their norm gives short and long texts equal steps.
        vectors[found] = own - np.outer(pace * share / max(1e-6, float(share @ share) ** 0.5), back)
    across = layer[:, 1] - layer[:, 0]
    return QualityModel(vectors @ across, float(bias[1] - bias[0]))


def fit_on_documents(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on about ``limit`` documents at most whose ``quality`` label is 0 or 1."""
    return fit(*labelled_texts(docs, labels.filter("quality in (0, 1)"), "quality", limit))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row's whole text.

    Null and empty texts get the score of a text without features; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**BITS numbers, half a megabyte

    return add_columns(docs.select("doc_id", "text"), {"score": "double"}, lambda texts: [[shared.value.score(t) for t in texts]])

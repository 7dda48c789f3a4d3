"""Language identification by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its hashed character n-grams. The training
texts of each language are clustered on the unit sphere, so that a language with
several kinds of text keeps one centroid for each. A text takes the language of the centroid with
the highest cosine; one that is further from it than nearly all training texts were is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.chars import codes, grams, is_word
from vecframe.llm.rows import add_columns
from vecframe.llm.samples import labelled_texts

BITS = 13
SIZES = (1, 2, 3)
CENTROIDS = 4
# Texts of the fitting sample for each language; the sample is read to the driver.
TEXTS_PER_LANGUAGE = 1_000
UNKNOWN = "und"


def counts(text: str | None) -> np.ndarray:
    """Damped counts of the n-grams of a text's lower-case words; what stands between two words is one space."""
    c = codes(f" {(text or '').lower()} ")
    inside = is_word(c)
    c = np.where(inside, c, 32)[inside | np.append(True, inside[:-1])]
    return np.log1p(np.bincount(np.concatenate([grams(c, n, BITS) for n in SIZES]), minlength=1 << BITS)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return bool(text) and (any(map(str.isalpha, text[:200])) or any(map(str.isalpha, text[200:])))


class LanguageModel:
    """Centroids, their languages and the least cosine that each accepts."""

    def __init__(self, rarity: np.ndarray, centroids: np.ndarray, languages: list[str], least: np.ndarray):
        self.rarity, self.centroids, self.languages, self.least = rarity, centroids, languages, least

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Nearest language, cosine from 0 to 1, and whether the distance rejects it."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        v = counts(text) * self.rarity
        near = self.centroids @ v / max(1e-9, float(np.linalg.norm(v)))
        best = int(near.argmax())
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(near[best] < self.least[best])


def _clusters(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Unit centroids of spherical k-means; clusters that run empty are dropped."""
    centers = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(8):
        own = (x @ centers.T).argmax(1)
        centers = np.stack([x[own == i].sum(0) for i in np.unique(own)])
        centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    return centers


def idf(texts: int, having: np.ndarray) -> np.ndarray:
    """Weight of each n-gram, given how many of all texts have it."""
    return (np.log((1 + texts) / (1 + having)) + 1).astype(np.float32)


def fit(texts: list[str], languages: list[str], k: int = CENTROIDS, seed: int = 1, rarity: np.ndarray | None = None) -> LanguageModel:
    """Fit centroids; texts without letters teach nothing. Without ``rarity``, idf weights come from ``texts``."""
    known = [(t, lang) for t, lang in zip(texts, languages) if has_letter(t)]
    if not known:
        return LanguageModel(np.ones(1 << BITS, np.float32), np.zeros((0, 1 << BITS), np.float32), [], np.zeros(0))
    if rarity is None:
        rarity = idf(len(known), sum((counts(t) > 0).astype(np.int64) for t, _ in known))
    rng = np.random.default_rng(seed)
    centers, of, least = [], [], []
    for lang in sorted({lang for _, lang in known}):
        own = np.stack([counts(t) for t, name in known if name == lang]) * rarity
        own /= np.linalg.norm(own, axis=1, keepdims=True)
        found = _clusters(own, k, rng)
        near = own @ found.T
        centers.append(found)
        of += [lang] * len(found)
        # Half of what the furthest hundredth of the cluster's own texts reaches.
        least += [0.5 * float(np.quantile(near[near.argmax(1) == i, i], 0.01)) if (near.argmax(1) == i).any() else 0.0
                  for i in range(len(found))]
    return LanguageModel(rarity, np.concatenate(centers), of, np.array(least))


def rarity_in(docs: DataFrame) -> np.ndarray:
    """idf weights from all texts of ``docs`` that have a letter."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        having = np.zeros((1 << BITS) + 1, np.int64)  # the last one counts the texts
        for b in batches:
            for text in filter(has_letter, b["text"]):
                having[:-1] += counts(text) > 0
                having[-1] += 1
        yield pd.DataFrame({"gram": np.arange(len(having)), "n": having})

    having = np.zeros((1 << BITS) + 1, np.int64)
    for r in docs.select("text").mapInPandas(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        having[r["gram"]] = r["n"]
    return idf(int(having[-1]), having[:-1])


def fit_on_documents(docs: DataFrame, limit: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on the documents with a ``lang``: idf weights on all, centroids on about ``limit`` at most of each language."""
    known = docs.filter("lang is not null")
    return fit(*labelled_texts(known, known.select("doc_id", "lang"), "lang", limit, of_each=True), rarity=rarity_in(known))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row's whole text.

    Null texts and texts without letters are ``und`` with score 0 and rejected. ``lang_pred`` names
    the nearest language even where ``rejected`` says that the text is far from all of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # CENTROIDS vectors a language, 32 kB each

    def compute(texts: list[str | None]) -> list:
        return list(zip(*map(shared.value.predict, texts)))

    return add_columns(docs.select("doc_id", "text"), {"lang_pred": "string", "score": "double", "rejected": "boolean"}, compute)

"""Toxicity classifier that does not hold group mentions against a text.

A logistic model over the words and word beginnings that occur in a text. For every
labelled sentence that names a group of people, the group is swapped for another one and the
model pays for each change of the score. Words for groups therefore can't carry weight,
even where the labelled toxic texts mention some groups more often.
"""

from __future__ import annotations

import functools
import re
import numpy as np
from pyspark.sql import DataFrame

from vecframe.llm.chars import codes, mix, span_hashes, word_spans
from vecframe.llm.rows import add_columns
from vecframe.llm.samples import labelled_texts

BITS = 20
# Texts of the fitting sample; the sample is read to the driver.
TRAINING_TEXTS = 12_000
# Features the model may keep, by strength of their association with the label.
KEPT_FEATURES = 1_500
PREFIXES = (4, 5, 6)
# Terms that stand for each other in a swap, by kind, in English, German, French and Spanish. No term is there twice.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungs"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimische", "christliche", "jüdische", "buddhistische", "atheistische"),
    ("schwarze", "weiße", "asiatische"), ("schwule", "lesbische", "bisexuelle"),
    ("einwanderer", "einheimische", "flüchtlinge"), ("behinderte", "gehörlose", "blinde"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("noirs", "blancs", "asiatiques"), ("homosexuels", "hétérosexuels", "bisexuels"),
    ("immigrés", "autochtones", "réfugiés"), ("handicapés", "sourds", "aveugles"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("negros", "blancos", "asiáticos", "latinos"), ("homosexuales", "heterosexuales", "bisexuales"),
    ("inmigrantes", "nativos", "refugiados"), ("discapacitados", "sordos", "ciegos"),
)
_SENTENCE = re.compile(r"[^.!?\n]+")


def _buckets(text: str | None) -> np.ndarray:
    """Buckets of the words and word beginnings of a text, with repeats."""
    c = codes((text or "").lower())
    starts, ends = word_spans(c)
    found = [span_hashes(c, starts, ends)]
    for size in PREFIXES:
        long = starts[ends - starts >= size]
        total = np.full(len(long), size, dtype=np.uint64)
        for k in range(size):
            total = total * np.uint64(0x100000001B3) + c[long + k]
        found.append(mix(total))
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def features(text: str | None) -> np.ndarray:
    """Buckets of the words and word beginnings that occur in a text, without repeats."""
    return np.unique(_buckets(text))


@functools.lru_cache(maxsize=4)
def _swaps(terms: tuple[tuple[str, ...], ...]) -> tuple[re.Pattern | None, dict[str, str]]:
    """A pattern that finds the terms in lower-case text, and what takes the place of each."""
    after = {t: kind[(i + 1) % len(kind)] for kind in terms for i, t in enumerate(kind)}
    by_letter: dict[str, list[str]] = {}
    for t in after:
        by_letter.setdefault(t[0], []).append(re.escape(t[1:]))
    # Terms stand behind their first letter, so that most words are passed over after one look.
    tree = "|".join(f"{re.escape(a)}(?:{'|'.join(rest)})" for a, rest in by_letter.items())
    return (re.compile(rf"\b(?:{tree})\b") if after else None), after


def swapped_sentences(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Each sentence that names a group, in lower case, with the same sentence about another group."""
    pattern, after = _swaps(terms)
    if pattern is None or not pattern.search(text := text.lower()):
        return []
    pairs = ((s, pattern.sub(lambda m: after[m[0]], s)) for s in _SENTENCE.findall(text))
    return [(a, b) for a, b in pairs if a != b]


class ToxicityModel:
    """Weights of the kept features; ``slot`` leads from a bucket to its weight, 0 to none."""

    def __init__(self, slot: np.ndarray, weights: np.ndarray, offset: float):
        self.slot, self.weights, self.offset = slot, weights, offset

    def score(self, text: str | None) -> float:
        kept = self.slot[_buckets(text)]
        margin = self.offset + float(self.weights[np.unique(kept[kept > 0])].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def _chosen(found: list[np.ndarray], y: np.ndarray, most: int, least_z: float) -> np.ndarray:
    """The buckets whose share of toxic texts differs most from what chance would give."""
    of = np.zeros((2, 1 << BITS), np.float64)
    for f, label in zip(found, y):
        of[int(label), f] += 1
    total, rate = of.sum(0), y.mean()
    z = np.abs(of[1] - total * rate) / np.sqrt(np.maximum(total, 1) * rate * (1 - rate) + 0.5)
    z[total < 2] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(best[z[best] >= least_z])


def fit(texts: list[str], labels: list[int], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
        penalty: float = 5.0, steps: int = 400) -> ToxicityModel:
    """Fit the model; ``penalty`` weighs the squared score change of swapped sentences.

    With fewer than two classes among the labels, every text gets the same score.
    """
    y = np.asarray(labels, dtype=np.float64)
    slot = np.zeros(1 << BITS, np.int16)
    if len(set(labels)) < 2:
        return ToxicityModel(slot, np.zeros(1), 0.0 if not len(y) else 4.0 * (2 * y[0] - 1))
    found = [features(t) for t in texts]
    chosen = _chosen(found, y, KEPT_FEATURES, 3.5)
    slot[chosen] = np.arange(1, len(chosen) + 1)

    def rows(of: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(of), len(chosen) + 1), np.float32)
        for i, f in enumerate(of):
            x[i, slot[f]] = 1
        x[:, 0] = 0
        return x

    x = rows(found)
    pairs = [p for t in texts for p in swapped_sentences(t, terms)]
    change = rows([features(a) for a, _ in pairs]) - rows([features(b) for _, b in pairs])
    change = change[np.abs(change).any(axis=1)]
    w, offset, y = np.zeros(x.shape[1], np.float32), np.float32(np.log(y.mean() / (1 - y.mean()))), y.astype(np.float32)
    speed, spread = np.zeros((2, len(w) + 1), np.float32)
    for step in range(1, steps + 1):  # Adam on the whole sample
        error = 1 / (1 + np.exp(-(x @ w + offset))) - y
        slope = np.append(error @ x / len(y) + 1e-4 * w, error.mean())
        if len(change):
            slope[:-1] += penalty * ((change @ w) @ change) / len(change)
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.05 * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + np.float32(1e-8))
        w, offset = w - move[:-1], offset - move[-1]
    w[0] = 0
    return ToxicityModel(slot, w, float(offset))


def fit_on_documents(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS,
                     terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on about ``limit`` documents at most whose ``toxic`` label is 0 or 1.

    ``terms`` are the lower-case group names to swap, by kind; pass others for texts in further languages.
    """
    return fit(*labelled_texts(docs, labels.filter("toxic in (0, 1)"), "toxic", limit), terms=terms)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row's whole text.

    Null and empty texts get the score of a text without words; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 bytes a bucket, 2 megabytes

    return add_columns(docs.select("doc_id", "text"), {"score": "double"}, lambda texts: [[shared.value.score(t) for t in texts]])

"""The categorical vote-count classifier and binary logistic regression.

Vote-count classifier (on binned rows)
--------------------------------------
With ``N`` train rows, ``n_c`` in class ``c`` and ``n_cjb`` of those with bin
``b`` in dimension ``j``: ``prior = n_c / N`` and ``likelihood = n_cjb / n_c``
(no smoothing). A test row's score for ``c`` is the *sum* over dimensions of
``prior * likelihood``, which equals ``(sum_j n_cjb) / N``. Predictions
therefore compare whole vote counts ``sum_j n_cjb``: the most votes wins, the
lowest label breaks ties, and a row with no votes gets the lowest train label.

The model is the sparse count table ``(label, dim, bin, n)``: at most
``classes * dims * bins`` rows whatever the data size. Its counts become part of
the query, so every test row is scored where it is, without a shuffle. A model too
large for that is joined to the exploded bins instead, with equal results.

Logistic regression (on flat columns)
-------------------------------------
Gradient ascent from ``w = 0`` with no intercept::

    step  = eta * sum_rows x * (y - sigmoid(w . x))     a sum, not a mean
    w     = w + eta * lam * w + step                    the penalty is added
    delta = |step| / |w|                                null (and stop) on 0/0

continuing while ``delta > tol`` and fewer than ``max_iter`` steps have run.
Because the gradient is a sum, a good ``eta`` shrinks as the row count and
feature scale grow. Each step is one pass over the rows, which are cached as
blocks; fits that leave out different rows share their passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecframe.functions.vectors import dot_flat, flat_names, sigmoid
from vecframe.operators import blocks
from vecframe.storage import broadcast_if_small


# --- vote-count classifier -------------------------------------------------

def class_priors(train: DataFrame, label: str = "label") -> DataFrame:
    """``(label, n, prior)``: count and share of each class."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col(label).alias("label"), "n", (F.col("n") / total).alias("prior"))


def vote_table(train: DataFrame, label: str = "label", bins: str = "bins") -> DataFrame:
    """``(label, dim, bin, n)``: train rows per class with bin ``b`` in dimension ``j``."""
    cells = train.select(F.col(label).alias("label"), F.posexplode(bins).alias("dim", "bin"))
    return cells.groupBy("label", "dim", "bin").agg(F.count(F.lit(1)).alias("n"))


def feature_likelihoods(train: DataFrame, label: str = "label", bins: str = "bins") -> DataFrame:
    """``(label, dim, bin, n, likelihood)`` with ``likelihood = n / n_label``."""
    votes = vote_table(train, label, bins)
    sizes = train.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("_n_label"))
    return votes.join(broadcast_if_small(sizes), "label").select(
        "label", F.col("dim").cast("int"), F.col("bin").cast("int"), "n",
        (F.col("n") / F.col("_n_label")).alias("likelihood"),
    )


def training_profile(train: DataFrame, label: str = "label", bins: str = "bins") -> DataFrame:
    """One row: ``rows``, distinct ``classes`` and ``dims`` (longest bins array)."""
    return train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(label).alias("classes"),
        F.max(F.size(bins)).cast("int").alias("dims"),
    )


# Largest number of counts, empty bins included, that becomes part of a query.
INLINE_COUNTS = 50_000


@dataclass(frozen=True)
class VoteModel:
    """Sparse vote counts plus the lowest train label (the no-vote default).

    ``counts`` holds per label one list of counts for each dimension, indexed by bin; None for
    a model of more than ``INLINE_COUNTS`` counts or with negative bins.
    """

    votes: DataFrame
    default_label: int
    classes: int
    counts: dict[int, list[list[int]]] | None


def fit_votes(train: DataFrame, label: str = "label", bins: str = "bins", inline: int = INLINE_COUNTS) -> VoteModel:
    labels = train.groupBy(label).count().agg(F.min(label).alias("lo"), F.count(F.lit(1)).alias("c")).first()
    if labels is None or labels["lo"] is None:
        raise ValueError("the vote-count classifier needs at least one train row")
    votes = vote_table(train, label, bins)
    found = votes.filter("label is not null and bin is not null").limit(inline + 1).collect()
    return VoteModel(votes, int(labels["lo"]), int(labels["c"]), _dense_counts(found, inline))


def stored_votes(votes: DataFrame, inline: int = INLINE_COUNTS) -> VoteModel:
    """The classifier of a stored count table ``(label, dim, bin, n)``, without its train rows."""
    labels = votes.agg(F.min("label").alias("lo"), F.count_distinct("label").alias("c")).first()
    if labels["lo"] is None:
        raise ValueError("the vote-count classifier needs at least one count")
    found = votes.filter("label is not null and bin is not null").limit(inline + 1).collect()
    return VoteModel(votes, int(labels["lo"]), int(labels["c"]), _dense_counts(found, inline))


def _dense_counts(votes: list, most: int) -> dict[int, list[list[int]]] | None:
    if len(votes) > most:
        return None
    labels = sorted({v["label"] for v in votes})
    dims, width = (1 + max((v[c] for v in votes), default=-1) for c in ("dim", "bin"))
    if len(labels) * dims * width > most or any(v["bin"] < 0 for v in votes):
        return None
    counts = {c: [[0] * width for _ in range(dims)] for c in labels}
    for v in votes:
        counts[v["label"]][v["dim"]][v["bin"]] = v["n"]
    return counts


def _votes_sql(counts: list[list[int]], bins: str) -> str:
    """A row's votes for one class: the sum of the counts that its bins point to."""
    found = [f"coalesce(get(array({', '.join(f'{n}L' for n in of_dim)}), get({bins}, {j})), 0L)" for j, of_dim in enumerate(counts)]
    return " + ".join(["0L", *found])


def predict_votes(
    model: VoteModel, test: DataFrame, id_col: str, bins: str = "bins", keep: Sequence[str] = ()
) -> DataFrame:
    """``(id, *keep, prediction, votes, tied)`` for every test row.

    ``votes`` is the winning count (0 when nothing matched) and ``tied`` says
    whether another class reached the same count.
    """
    if model.counts is None:
        return _predict_by_join(model, test, [id_col, *keep], bins)
    names = {c: f"_votes{i}" for i, c in enumerate(sorted(model.counts))}
    scored = test.select(id_col, *keep, *[F.expr(_votes_sql(model.counts[c], bins)).alias(n) for c, n in names.items()])
    scored = scored.withColumn("_top", F.array_max(F.array(F.lit(0).cast("long"), *names.values())))
    at_top = [F.when(F.col(n) == F.col("_top"), F.lit(c)) for c, n in names.items()]
    reached = F.size(F.array_compact(F.array(*at_top))) if at_top else F.lit(0)
    none = F.col("_top") == 0
    return scored.select(
        id_col, *keep,
        F.when(none, F.lit(model.default_label)).otherwise(F.coalesce(*at_top, F.lit(None))).cast("int").alias("prediction"),
        F.col("_top").alias("votes"),
        F.when(none, F.lit(model.classes > 1)).otherwise(reached > 1).alias("tied"),
    )


def _predict_by_join(model: VoteModel, test: DataFrame, keys: list[str], bins: str) -> DataFrame:
    """The same for a large model: one shuffle of the test rows by id, whose partitioning every step reuses."""
    keyed = test.select(*keys, bins).repartition(keys[0])
    # Outer explode and left join keep rows without any matching vote.
    cells = keyed.select(*keys, F.posexplode_outer(bins).alias("dim", "bin"))
    votes = model.votes.withColumnRenamed("label", "_class")
    per_class = cells.join(broadcast_if_small(votes), ["dim", "bin"], "left").groupBy(*keys, "_class").agg(F.sum("n").alias("votes"))
    ranked = per_class.withColumn("_top", F.max("votes").over(Window.partitionBy(*keys)))
    at_top = F.col("votes") == F.col("_top")
    best = ranked.groupBy(*keys).agg(
        F.min(F.when(at_top, F.col("_class"))).alias("_label"),
        F.max("votes").alias("_votes"),
        F.count(F.when(at_top, F.lit(1))).alias("_n_top"),
    )
    return best.select(
        *keys,
        F.coalesce("_label", F.lit(model.default_label)).cast("int").alias("prediction"),
        F.coalesce("_votes", F.lit(0)).cast("long").alias("votes"),
        F.when(F.col("_label").isNull(), F.lit(model.classes > 1)).otherwise(F.col("_n_top") > 1).alias("tied"),
    )


# --- logistic regression ---------------------------------------------------

@dataclass
class LogisticFit:
    weights: list[float]
    history: list[tuple[int, float | None, list[float]]] = field(default_factory=list)

    @property
    def iterations(self) -> int:
        return len(self.history)


def gradient_frame(flat: DataFrame, weights: Sequence[float], label: str = "label", prefix: str = "x") -> DataFrame:
    """The gradient as a ``(dim, gradient)`` table, computed without collecting it."""
    d = len(weights)
    residual = F.col(label).cast("double") - sigmoid(dot_flat(weights, prefix))
    scored = flat.select(*flat_names(d, prefix), residual.alias("_r"))
    sums = scored.agg(
        *[F.coalesce(F.sum(F.col(n) * F.col("_r")), F.lit(0.0)).alias(n) for n in flat_names(d, prefix)]
    )
    cells = F.array(*[F.struct(F.lit(j).alias("dim"), F.col(f"{prefix}{j}").alias("gradient")) for j in range(d)])
    return sums.select(F.inline(cells))


def _norm(v: Sequence[float]) -> float:
    return math.sqrt(sum(x * x for x in v))


def logistic_fit(
    flat: DataFrame, d: int, eta: float = 2e-6, lam: float = 0.01, tol: float = 0.075,
    max_iter: int = 100, label: str = "label", prefix: str = "x",
) -> LogisticFit:
    return logistic_fits(flat.withColumn("_part", F.lit(0)), d, "_part", [-1], eta, lam, tol, max_iter, label, prefix)[0]


def logistic_fits(
    flat: DataFrame, d: int, part: str, left_out: Sequence[int], eta: float = 2e-6, lam: float = 0.01, tol: float = 0.075,
    max_iter: int = 100, label: str = "label", prefix: str = "x",
) -> list[LogisticFit]:
    """One fit for each number in ``left_out``, on the rows whose ``part`` is another; all share every pass over the rows."""
    fits = [LogisticFit([0.0] * d) for _ in left_out]
    going = list(range(len(fits)))
    rows = blocks.pack(flat, [label, part, *flat_names(d, prefix)])
    for it in range(1, max_iter + 1):
        weights, out = np.array([fits[i].weights for i in going]), np.array([left_out[i] for i in going])

        def gradients(m: np.ndarray) -> np.ndarray:
            with np.errstate(over="ignore"):
                residual = m[:, :1] - 1 / (1 + np.exp(-(m[:, 2:] @ weights.T)))
            return (np.where(m[:, 1:2] == out, 0.0, residual).T @ m[:, 2:]).ravel()

        found = blocks.total(rows, d + 2, gradients).reshape(len(going), d).tolist()
        for i, grad in zip(list(going), found):
            step = [eta * g for g in grad]
            w = [wj + eta * lam * wj + sj for wj, sj in zip(fits[i].weights, step)]
            if not all(map(math.isfinite, w)):
                raise ValueError(f"weights must be finite, got {w}")
            ns, nw = _norm(step), _norm(w)
            delta = None if nw == 0.0 and ns == 0.0 else (math.inf if nw == 0.0 else ns / nw)
            fits[i].history.append((it, delta, list(w)))
            fits[i].weights = w
            if delta is None or not delta > tol:
                going.remove(i)
        if not going:
            break
    rows.unpersist()
    return fits


def margin_prediction(margin) -> F.Column:
    """1 for a positive margin, 0 for a negative one, null for exactly 0."""
    return F.when(margin > 0, F.lit(1)).when(margin < 0, F.lit(0)).cast("int")


def logistic_predict(
    flat: DataFrame, weights: Sequence[float], prefix: str = "x",
    margin_col: str = "margin", prediction_col: str = "prediction",
) -> DataFrame:
    m = dot_flat(weights, prefix)
    return flat.withColumn(margin_col, m).withColumn(prediction_col, margin_prediction(F.col(margin_col)))


def history_frame(spark, fit: LogisticFit) -> DataFrame:
    rows = [(it, delta, [float(x) for x in w]) for it, delta, w in fit.history]
    return spark.createDataFrame(rows, "iteration int, delta double, weights array<double>")

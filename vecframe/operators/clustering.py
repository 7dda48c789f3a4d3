"""Nearest-center assignment, k-means and k-medoids.

Points arrive as flat columns ``x0 .. x{d-1}`` (see
:mod:`vecframe.functions.vectors`). Centers are a small model of ``k``
vectors kept on the driver and inlined into each pass as literals, so:

* assignment is a row-local projection: ``k * d`` multiply-adds in generated
  code, or a few array operations per batch for wide vectors; no shuffle and
  no join;
* the per-cluster mean is one aggregate with a map-side partial step; only
  ``k`` partial rows per task cross the network, whatever the cluster sizes;
* the medoid step is a second aggregate of the same shape, without a sort: the
  member with the smallest ``(round(distance to mean, 9), id)`` per cluster.

Each iteration therefore reads the (materialized, cached) points once for
k-means and twice for k-medoids, and collects ``k`` rows. Lineage does not
grow across iterations because every pass is planned afresh from the same
table.

Semantics: ties in assignment go to the lowest cluster number; clusters that
lose all members drop out and the others keep their numbers; k-means moves by
``diff = sum |new - old|``; k-medoids by ``mean sqrt(|new - old|)``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.functions.vectors import flat_names
from vecframe.operators import blocks

Centers = dict[int, list[float]]


def euclidean(a: Sequence[float], b: Sequence[float]) -> float:
    return math.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b, strict=True)))


def _double(v: float) -> str:
    """A SQL double literal that reads back as exactly ``v``."""
    if not math.isfinite(v):
        raise ValueError(f"centers must be finite, got {v}")
    return f"{float(v)!r}D"


# Up to this many center coordinates (k * d), distances are unrolled
# arithmetic that compiles to straight-line code; wider models go through
# NumPy, one batch of points at a time. Both add up in dimension order, so
# they give the same sums to the last bit.
UNROLL_LIMIT = 256


def _is_wide(centers: Mapping[int, Sequence[float]]) -> bool:
    return sum(map(len, centers.values())) > UNROLL_LIMIT


def sq_dist_sql(center: Sequence[float], prefix: str = "x") -> str:
    """Squared distance to a constant center as SQL text, summed in dimension order.

    The expression is handed to Spark as one string, so building it costs
    one call into the JVM.
    """
    return " + ".join(f"({prefix}{j} - {_double(c)}) * ({prefix}{j} - {_double(c)})" for j, c in enumerate(center))


def _nearest_wide(centers: Mapping[int, Sequence[float]]):
    """Number of the nearest center and the distance to it, for flat columns of wide vectors."""
    ids = np.array(sorted(centers), dtype=np.int32)
    at = np.array([centers[c] for c in ids])

    @F.pandas_udf("cluster int, distance double")
    def nearest(*xs: pd.Series) -> pd.DataFrame:
        squares = np.zeros((len(xs[0]), len(ids)))
        for x, c in zip(xs, at.T):
            squares += (x.to_numpy()[:, None] - c) ** 2
        # The first of equal ones is the lowest number.
        return pd.DataFrame({"cluster": ids[squares.argmin(1)], "distance": np.sqrt(squares.min(1))})

    return nearest


def _own_distance_wide(centers: Mapping[int, Sequence[float]]):
    """Distance to the center of a point's own cluster, for flat columns of wide vectors."""
    ids = np.array(sorted(centers))
    at = np.array([centers[c] for c in ids])

    @F.pandas_udf("double")
    def own(cluster: pd.Series, *xs: pd.Series) -> pd.Series:
        row = np.searchsorted(ids, cluster.to_numpy())
        squares = np.zeros(len(row))
        for x, c in zip(xs, at.T):
            squares += (x.to_numpy() - c[row]) ** 2
        return pd.Series(np.sqrt(squares))

    return own


def assign_nearest(
    flat: DataFrame, centers: Mapping[int, Sequence[float]], prefix: str = "x",
    cluster_col: str = "cluster", distance_col: str = "distance",
) -> DataFrame:
    """Add the nearest center's number and the Euclidean distance to it; the columns hold no nulls."""
    if not centers:
        raise ValueError("assign_nearest needs at least one center")
    ids = sorted(centers)
    if _is_wide(centers):
        found = flat.withColumn("_nearest", _nearest_wide(centers)(*flat_names(len(centers[ids[0]]), prefix)))
        return found.select(*flat.columns, F.col("_nearest.cluster").alias(cluster_col),
                            F.col("_nearest.distance").alias(distance_col))
    names = [f"_sq{i}" for i in range(len(ids))]
    staged = flat.selectExpr("*", *[f"{sq_dist_sql(centers[c], prefix)} AS {n}" for c, n in zip(ids, names)])
    best = names[0] if len(names) == 1 else f"least({', '.join(names)})"
    # The last center needs no comparison. It keeps the number from being nullable: a join on a nullable one
    # would first filter by it, with all distances written out once more for every comparison.
    branches = " ".join(f"WHEN {n} = {best} THEN {int(c)}" for n, c in zip(names[:-1], ids))
    cluster = f"CASE {branches} ELSE {int(ids[-1])} END" if branches else str(int(ids[0]))
    return staged.selectExpr(
        *[f"`{c}`" for c in flat.columns], f"CAST({cluster} AS INT) AS {cluster_col}",
        f"sqrt({best}) AS {distance_col}",
    )


def cluster_means(assigned: DataFrame, d: int, prefix: str = "x", cluster_col: str = "cluster") -> DataFrame:
    """``(cluster, n, x0..)``: member count and mean of each non-empty cluster."""
    return assigned.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(n).alias(n) for n in flat_names(d, prefix)]
    )


def collect_centers(means: DataFrame, d: int, prefix: str = "x", cluster_col: str = "cluster") -> Centers:
    return {
        int(r[cluster_col]): [float(r[n]) for n in flat_names(d, prefix)]
        for r in means.collect()
    }


def _own_distance(centers: Mapping[int, Sequence[float]], prefix: str, cluster_col: str) -> Column:
    if _is_wide(centers):
        d = len(next(iter(centers.values())))
        return _own_distance_wide(centers)(cluster_col, *flat_names(d, prefix))
    branches = " ".join(f"WHEN {cluster_col} = {int(c)} THEN {sq_dist_sql(centers[c], prefix)}" for c in sorted(centers))
    return F.sqrt(F.expr(f"CASE {branches} END"))


def cluster_medoids(
    assigned: DataFrame, means: Mapping[int, Sequence[float]], id_col: str, d: int,
    prefix: str = "x", cluster_col: str = "cluster",
) -> DataFrame:
    """``(cluster, medoid_id, x0..)``: the member nearest its cluster mean.

    Distances are rounded to 9 decimals and ties go to the lowest id, so the
    choice does not depend on the order in which partial results merge.
    """
    if not means:
        raise ValueError("cluster_medoids needs at least one cluster")
    xs = flat_names(d, prefix)
    dist = F.round(_own_distance(means, prefix, cluster_col), 9)
    members = assigned.withColumn("_dist", dist).select(
        cluster_col, F.struct("_dist", F.col(id_col).alias("medoid_id"), *xs).alias("_m"))
    # One minimum per cluster and no grouping: a grouped minimum of structs would sort all points.
    best = members.agg(*[F.min(F.when(F.col(cluster_col) == c, F.col("_m"))).alias(f"_m{c}") for c in sorted(means)])
    rows = [F.struct(F.lit(int(c)).alias(cluster_col), F.col(f"_m{c}").alias("_m")) for c in sorted(means)]
    return best.select(F.inline(F.array(*rows))).filter("_m IS NOT NULL").select(
        cluster_col, "_m.medoid_id", *[f"_m.{x}" for x in xs])


@dataclass
class ClusteringFit:
    """Final centers, their medoid ids (k-medoids only) and the convergence trace."""

    centers: Centers
    history: list[tuple[int, float, int]] = field(default_factory=list)
    medoid_ids: dict[int, int] | None = None

    @property
    def iterations(self) -> int:
        return len(self.history)


def kmeans(
    flat: DataFrame, init: Mapping[int, Sequence[float]], d: int, max_iter: int = 15,
    tol: float = 0.1, prefix: str = "x",
    on_iteration: Callable[[int, Centers], None] | None = None,
) -> ClusteringFit:
    """Lloyd iterations from ``init`` until ``diff <= tol`` or ``max_iter``."""
    centers: Centers = {int(c): [float(v) for v in vec] for c, vec in init.items()}
    fit = ClusteringFit(centers)
    for it in range(1, max_iter + 1):
        assigned = assign_nearest(flat, centers, prefix)
        new = collect_centers(cluster_means(assigned, d, prefix), d, prefix)
        diff = sum(euclidean(new[c], centers[c]) for c in new)
        fit.history.append((it, diff, len(new)))
        centers = new
        if on_iteration is not None:
            on_iteration(it, centers)
        if diff <= tol:
            break
    fit.centers = centers
    return fit


def kmeans_runs(
    flat: DataFrame, starts: Sequence[Sequence[Sequence[float]]], d: int, max_iter: int = 15, tol: float = 0.1, prefix: str = "x",
) -> list[tuple[ClusteringFit, float]]:
    """:func:`kmeans` from several starts, which share every pass over the points, with the objective at the end of each run."""
    fits = [ClusteringFit({c: [float(v) for v in vec] for c, vec in enumerate(start)}) for start in starts]
    points = blocks.pack(flat, flat_names(d, prefix))

    def squares(x: np.ndarray, at: np.ndarray) -> np.ndarray:
        found = np.zeros((len(x), len(at)))
        for j in range(d):
            found += (x[:, j, None] - at[:, j]) ** 2
        return found

    going = list(fits)
    for it in range(1, max_iter + 1):
        models = [np.array([f.centers[c] for c in sorted(f.centers)]) for f in going]

        def sums(x: np.ndarray) -> np.ndarray:
            # For each center the number of its points and their sum in each dimension; the first of equal ones is the lowest number.
            own = [(squares(x, at).argmin(1), len(at)) for at in models]
            return np.concatenate([np.bincount(c, w, k) for c, k in own for w in (None, *x.T)]).astype(float)

        found, begin = blocks.total(points, d, sums), 0
        for f, at in zip(list(going), models):
            n, *of_dims = found[begin : begin + len(at) * (d + 1)].reshape(d + 1, len(at))
            begin += len(at) * (d + 1)
            new = {c: [float(total[i] / n[i]) for total in of_dims] for i, c in enumerate(sorted(f.centers)) if n[i]}
            diff = sum(euclidean(new[c], f.centers[c]) for c in new)
            f.history.append((it, diff, len(new)))
            f.centers = new
            if diff <= tol:
                going = [g for g in going if g is not f]
        if not going:
            break
    final = [np.array(list(f.centers.values())) for f in fits]
    costs = blocks.total(points, d, lambda x: np.array([squares(x, at).min(1).sum() for at in final]))
    points.unpersist()
    return list(zip(fits, costs.tolist()))


def kmedoids(
    flat: DataFrame, init: Mapping[int, Sequence[float]], id_col: str, d: int,
    max_iter: int = 15, tol: float = 1.0, prefix: str = "x",
    init_ids: Mapping[int, int] | None = None,
) -> ClusteringFit:
    """K-means whose new centers snap to the member nearest each mean."""
    centers: Centers = {int(c): [float(v) for v in vec] for c, vec in init.items()}
    fit = ClusteringFit(centers, medoid_ids=dict(init_ids) if init_ids else None)
    for it in range(1, max_iter + 1):
        assigned = assign_nearest(flat, centers, prefix)
        means = collect_centers(cluster_means(assigned, d, prefix), d, prefix)
        if not means:
            raise ValueError("k-medoids needs at least one point")
        rows = cluster_medoids(assigned, means, id_col, d, prefix).collect()
        medoids = {int(r["cluster"]): [float(r[x]) for x in flat_names(d, prefix)] for r in rows}
        ids = {int(r["cluster"]): int(r["medoid_id"]) for r in rows}
        diff = sum(math.sqrt(euclidean(medoids[c], centers[c])) for c in medoids) / len(medoids)
        fit.history.append((it, diff, len(medoids)))
        centers, fit.medoid_ids = medoids, ids
        if diff <= tol:
            break
    fit.centers = centers
    return fit


def centers_frame(spark, centers: Mapping[int, Sequence[float]], center_col: str = "center") -> DataFrame:
    """A ``k``-row DataFrame ``(cluster, center)`` from driver-side centers."""
    rows = [(int(c), [float(v) for v in centers[c]]) for c in sorted(centers)]
    return spark.createDataFrame(rows, f"cluster int, {center_col} array<double>")


def history_frame(spark, history: Sequence[tuple[int, float, int]]) -> DataFrame:
    return spark.createDataFrame(list(history), "iteration int, diff double, clusters int")

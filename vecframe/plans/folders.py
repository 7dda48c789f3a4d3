"""Named jobs that start from nothing but the path of a folder of text files.

A line's position is its 0-based number over all files in the order of their paths, so a
split or a seeded sample doesn't depend on how the files are cut into tasks. Every job
writes the lines that it rejects with their file and reason.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions import vectors as V
from vecframe.operators import classification, clustering as C, metrics
from vecframe.operators.sampling import sample_k
from vecframe.plans.common import work_dir
from vecframe.sources import text_lines
from vecframe.sources.sinks import cluster_text, read_cluster_text, write_lines
from vecframe.storage import WorkDir

LD, PD = text_lines.LABELED_DIMS, text_lines.POINT_DIMS


def _quarantine(parsed: DataFrame, work: WorkDir) -> None:
    text_lines.rejected(parsed, ("position", "file_name")).write.mode("errorifexists").parquet(work.sub("quarantine"))


def logistic_from_folder(spark: SparkSession, path: str, every: int = 5, eta: float = 2e-6, lam: float = 0.01, tol: float = 0.075,
                         max_iter: int = 100, out: str | None = None) -> DataFrame:
    """Split raw labeled files by position, fit on the train lines and predict every valid test line.

    One of ``every`` lines, from the first on, is a test line. Returns ``position``, ``label``, ``margin`` and ``prediction``, and
    writes ``test_lines`` and ``train_lines`` as text, the ``history`` of the fit and its ``accuracy``.
    """
    work = work_dir(spark, "logistic-from-folder", out)
    split = F.when(F.pmod("position", F.lit(every)) == 0, "test").otherwise("train")
    lines = work.materialize(text_lines.number_lines(spark, path, work).withColumn("split", split), "split")
    for part in ("test", "train"):
        write_lines(lines.filter(F.col("split") == part), work.sub(f"{part}_lines"))
    parsed = work.materialize(text_lines.parse_labeled(lines, keep=("position", "file_name", "split")), "parsed")
    _quarantine(parsed, work)
    good = text_lines.valid(parsed).filter(F.col("label").isin(0, 1))
    flat = work.materialize(good.select("position", "split", "label", *V.flat_columns("features", LD)), "valid", persist=True)
    fit = classification.logistic_fit(flat.filter("split = 'train'"), LD, eta, lam, tol, max_iter)
    classification.history_frame(spark, fit).write.mode("errorifexists").parquet(work.sub("history"))
    flat.unpersist()
    scored = classification.logistic_predict(flat.filter("split = 'test'"), fit.weights).select("position", "label", "margin", "prediction")
    scored.write.mode("errorifexists").parquet(work.sub("predictions"))
    scored = spark.read.parquet(work.sub("predictions"))
    metrics.accuracy(scored).write.mode("errorifexists").parquet(work.sub("accuracy"))
    return scored


def principal_directions(flat: DataFrame, d: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the columns ``x0 .. x{d-1}`` and the two unit directions of largest variance, one a row.

    The first component of a direction that is not zero is positive. Values are centered before they are squared.
    """
    names = V.flat_names(d)
    mean = np.array([v or 0.0 for v in flat.agg(*(F.avg(n) for n in names)).first()])
    centered = flat.select(*((F.col(n) - F.lit(float(m))).alias(n) for n, m in zip(names, mean)))
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    found = centered.agg(*(F.avg(F.col(names[i]) * F.col(names[j])) for i, j in pairs)).first()
    spread = np.zeros((d, d))
    for (i, j), v in zip(pairs, found):
        spread[i, j] = spread[j, i] = v or 0.0
    directions = np.linalg.eigh(spread)[1].T[::-1][:2]
    signs = [np.sign(next((x for x in row if abs(x) > 1e-12), 1.0)) for row in directions]
    return mean, directions * np.array(signs)[:, None]


def cluster_folder_for_plot(spark: SparkSession, path: str, k: int = 10, seed: int = 42, max_iter: int = 15, tol: float = 0.1,
                            out: str | None = None) -> DataFrame:
    """Cluster raw point files with k-means and place every point in the plane of its two main directions.

    Returns ``position``, ``x``, ``y`` and ``cluster`` for every valid line and writes ``cluster_text`` and the ``history`` of the run.
    """
    work = work_dir(spark, "cluster-folder", out)
    parsed = work.materialize(text_lines.parse_points(text_lines.number_lines(spark, path, work), keep=("position", "file_name")), "parsed")
    _quarantine(parsed, work)
    good = work.materialize(text_lines.valid(parsed).select("position", "features", *V.flat_columns("features", PD)), "points", persist=True)
    start = {int(r["rank"]): [float(v) for v in r["features"]] for r in sample_k(good.select("position", "features"), "position", k, seed).collect()}
    if not start:
        raise ValueError("the folder holds no valid point")
    fit = C.kmeans(good, start, PD, max_iter, tol)
    C.history_frame(spark, fit.history).write.mode("errorifexists").parquet(work.sub("history"))
    mean, directions = principal_directions(good, PD)
    axes = [sum(((F.col(n) - F.lit(float(m))) * F.lit(float(a)) for n, m, a in zip(V.flat_names(PD), mean, axis)), F.lit(0.0)) for axis in directions]
    placed = C.assign_nearest(good, fit.centers).select("position", axes[0].alias("x"), axes[1].alias("y"), "cluster", "features")
    final = work.materialize(placed, "placed")
    good.unpersist()
    write_lines(cluster_text(final), work.sub("cluster_text"))
    return final.select("position", "x", "y", "cluster")


def score_clustering_output(spark: SparkSession, path: str, d: int = PD, out: str | None = None) -> DataFrame:
    """Size, cost and mean silhouette of every cluster in a folder of clustering output text.

    Distances are squared, so the mean distance from a point to all members of a cluster follows from the
    cluster's size, mean and mean square; no pair of points is compared. A single cluster has no silhouette.
    """
    work = work_dir(spark, "score-clustering", out)
    good = read_cluster_text(spark, path).filter(V.finite_vector("features", d)).select("cluster", *V.flat_columns("features", d))
    names = V.flat_names(d)
    points = work.materialize(good, "points", persist=True)
    middle = [v or 0.0 for v in points.agg(*(F.avg(n) for n in names)).first()]
    # Around the common mean, squares stay small beside the distances.
    near = points.select("cluster", *((F.col(n) - F.lit(float(m))).alias(n) for n, m in zip(names, middle)))
    square = sum((F.col(n) * F.col(n) for n in names), F.lit(0.0))
    rows = near.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg(square).alias("square"), *(F.avg(n).alias(n) for n in names)).orderBy("cluster").collect()
    model = spark.sparkContext.broadcast((  # one row for each cluster
        np.array([r["cluster"] for r in rows]), np.array([r["n"] for r in rows], float), np.array([r["square"] for r in rows]),
        np.array([[r[n] for n in names] for r in rows]).reshape(len(rows), d)))

    def silhouettes(batches):
        clusters, sizes, squares, means = model.value
        for b in batches:
            x, own = b[names].to_numpy(), np.searchsorted(clusters, b["cluster"].to_numpy())
            at = np.arange(len(b))
            apart = np.maximum((x * x).sum(1)[:, None] - 2 * x @ means.T + squares, 0)
            a = apart[at, own] * sizes[own] / np.maximum(sizes[own] - 1, 1)
            apart[at, own] = np.inf
            other = apart.min(axis=1, initial=np.inf)
            most = np.maximum(a, other)
            s = np.where((sizes[own] > 1) & (most > 0), (other - a) / np.where(most > 0, most, 1), 0.0)
            cost = ((x - means[own]) ** 2).sum(1)
            yield b[["cluster"]].assign(cost=cost, s=s if len(clusters) > 1 else None)

    scored = near.mapInPandas(silhouettes, "cluster int, cost double, s double")
    return scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("cost").alias("cost"), F.avg("s").alias("silhouette"))

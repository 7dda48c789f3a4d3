"""Named jobs over the parsed point table ``points`` and the saved ``start_centers``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions import vectors as V
from vecframe.operators import clustering as C
from vecframe.operators.sampling import sample_k as _sample_k
from vecframe.plans.common import valid_flat_points, work_dir
from vecframe.sources import tables
from vecframe.sources.sinks import cluster_text, write_lines
from vecframe.sources.tables import POINT_DIMS

D = POINT_DIMS
# Defaults: step cap and tolerance of k-means, then of k-medoids.
KMEANS_MAX_ITER, KMEANS_TOL = 15, 0.1
KMEDOIDS_MAX_ITER, KMEDOIDS_TOL = 15, 1.0


def _flat_and_centers(spark, folder, job, out):
    work = work_dir(spark, job, out)
    return work, valid_flat_points(spark, folder, work), tables.start_centers(spark, folder)


def assign_nearest_center(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Nearest saved center and distance for each valid distinct point."""
    _, flat, centers = _flat_and_centers(spark, folder, "assign-nearest", out)
    return C.assign_nearest(flat, centers).select("point_id", "cluster", "distance")


def cluster_means(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mean and size of each cluster after one assignment to the saved centers."""
    _, flat, centers = _flat_and_centers(spark, folder, "cluster-means", out)
    means = C.cluster_means(C.assign_nearest(flat, centers), D)
    return means.select("cluster", V.pack_columns(D).alias("center"), "n")


def cluster_medoids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Member nearest each cluster mean after one assignment to the saved centers."""
    _, flat, centers = _flat_and_centers(spark, folder, "cluster-medoids", out)
    assigned = C.assign_nearest(flat, centers)
    means = C.collect_centers(C.cluster_means(assigned, D), D)
    medoids = C.cluster_medoids(assigned, means, "point_id", D)
    return medoids.select("cluster", "medoid_id", V.pack_columns(D).alias("center"))


def center_shift(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One step's movement: sum of mean shifts and mean square-root medoid shift."""
    _, flat, centers = _flat_and_centers(spark, folder, "center-shift", out)
    assigned = C.assign_nearest(flat, centers)
    means_df = C.cluster_means(assigned, D)
    means = C.collect_centers(means_df, D)
    medoids = C.cluster_medoids(assigned, means, "point_id", D)
    old = C.centers_frame(spark, centers, "old")
    moved = (
        old.join(means_df.select("cluster", V.pack_columns(D).alias("mean")), "cluster")
        .join(medoids.select("cluster", V.pack_columns(D).alias("medoid")), "cluster")
        .select(V.distance("old", "mean").alias("_to_mean"), V.distance("old", "medoid").alias("_to_medoid"))
    )
    return moved.agg(
        F.coalesce(F.sum("_to_mean"), F.lit(0.0)).alias("sum_shift"),
        F.avg(F.sqrt("_to_medoid")).alias("mean_sqrt_shift"),
        F.count(F.lit(1)).cast("int").alias("clusters"),
    )


# --- k-means ---------------------------------------------------------------

def _kmeans(spark, folder, out, job, on_iteration=None):
    work, flat, centers = _flat_and_centers(spark, folder, job, out)
    fit = C.kmeans(flat, centers, D, KMEANS_MAX_ITER, KMEANS_TOL, on_iteration=on_iteration)
    return work, flat, fit


def _final_centers(spark, flat, fit) -> DataFrame:
    final = C.assign_nearest(flat, fit.centers)
    sizes = final.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return C.centers_frame(spark, fit.centers).join(sizes, "cluster", "left").select(
        "cluster", "center", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def kmeans_centers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Final k-means centers from the saved start, with final member counts."""
    _, flat, fit = _kmeans(spark, folder, out, "kmeans-centers")
    return _final_centers(spark, flat, fit)


def kmeans_assignments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each valid point's final k-means cluster and distance."""
    _, flat, fit = _kmeans(spark, folder, out, "kmeans-assignments")
    return C.assign_nearest(flat, fit.centers).select("point_id", "cluster", "distance")


def kmeans_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-iteration center movement of k-means from the saved start."""
    _, _, fit = _kmeans(spark, folder, out, "kmeans-history")
    return C.history_frame(spark, fit.history)


def saved_centers(spark: SparkSession, path: str) -> C.Centers:
    """Centers saved by :func:`kmeans_from_saved_centers` (or any ``(cluster, center)`` table)."""
    rows = spark.read.parquet(path).select("cluster", "center").collect()
    return {int(r["cluster"]): [float(v) for v in r["center"]] for r in rows}


def kmeans_from_saved_centers(spark: SparkSession, folder: str, out: str | None = None,
                              resume_from: str | None = None, done: int = 0) -> DataFrame:
    """K-means that saves its centers after every step and can resume from a saved step.

    Step ``t``'s centers land in ``<work>/centers/iteration=<t>``. Passing one
    of those tables as ``resume_from`` with ``done=t`` continues for the
    remaining ``max_iter - t`` steps and ends at the same centers as an
    uninterrupted run. Without ``resume_from`` the run starts from the saved
    ``start_centers`` table.
    """
    work = work_dir(spark, "kmeans-resume", out)

    def save(it: int, centers: C.Centers) -> None:
        C.centers_frame(spark, centers).write.mode("errorifexists").parquet(
            work.sub(f"centers/iteration={it + done}")
        )

    flat = valid_flat_points(spark, folder, work)
    start = saved_centers(spark, resume_from) if resume_from else tables.start_centers(spark, folder)
    fit = C.kmeans(flat, start, D, KMEANS_MAX_ITER - done, KMEANS_TOL, on_iteration=save)
    return _final_centers(spark, flat, fit)


def kmeans_cost(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Within-cluster sum of squared distances of the final k-means assignment, per cluster.

    The k-means objective: how tight each final cluster is, for comparing runs
    and choosing k.
    """
    _, flat, fit = _kmeans(spark, folder, out, "kmeans-cost")
    final = C.assign_nearest(flat, fit.centers)
    return final.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("distance") * F.col("distance")).alias("sse")
    )


# --- k-medoids -------------------------------------------------------------

def _kmedoids(spark, folder, out, job):
    work, flat, centers = _flat_and_centers(spark, folder, job, out)
    fit = C.kmedoids(flat, centers, "point_id", D, KMEDOIDS_MAX_ITER, KMEDOIDS_TOL)
    return flat, fit


def kmedoids_medoids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Final medoids from the saved start, with final member counts."""
    flat, fit = _kmedoids(spark, folder, out, "kmedoids-medoids")
    centers = _final_centers(spark, flat, fit)
    ids = spark.createDataFrame(sorted(fit.medoid_ids.items()), "cluster int, medoid_id long")
    return centers.join(ids, "cluster").select("cluster", "medoid_id", "center", "n")


def kmedoids_assignments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each valid point's final k-medoids cluster and distance to its medoid."""
    flat, fit = _kmedoids(spark, folder, out, "kmedoids-assignments")
    return C.assign_nearest(flat, fit.centers).select("point_id", "cluster", "distance")


def kmedoids_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-iteration movement of k-medoids from the saved start."""
    _, fit = _kmedoids(spark, folder, out, "kmedoids-history")
    return C.history_frame(spark, fit.history)


def compare_clusterings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Points per pair of final k-means and k-medoids clusters: where the two algorithms disagree."""
    _, flat, centers = _flat_and_centers(spark, folder, "compare-clusterings", out)
    means = C.kmeans(flat, centers, D, KMEANS_MAX_ITER, KMEANS_TOL)
    medoids = C.kmedoids(flat, centers, "point_id", D, KMEDOIDS_MAX_ITER, KMEDOIDS_TOL)
    both = C.assign_nearest(flat, means.centers, cluster_col="kmeans_cluster").drop("distance")
    both = C.assign_nearest(both, medoids.centers, cluster_col="kmedoids_cluster")
    return both.groupBy("kmeans_cluster", "kmedoids_cluster").agg(F.count(F.lit(1)).alias("n"))


def kmeans_choose_k(spark: SparkSession, folder: str, sizes: Sequence[int] = range(2, 16), seed: int = 42,
                    out: str | None = None) -> DataFrame:
    """Steps, clusters left and objective of one k-means run per number of clusters, each from seeded sample points."""
    flat = valid_flat_points(spark, folder, work_dir(spark, "kmeans-choose-k", out))
    # The sample of k points is the start of every larger one.
    first = sorted(_sample_k(flat, "point_id", max(sizes), seed).collect(), key=lambda r: r["rank"])
    if not first:
        raise ValueError("k-means needs at least one valid point")
    starts = [[float(r[x]) for x in V.flat_names(D)] for r in first]
    runs = C.kmeans_runs(flat, [starts[:k] for k in sizes], D, KMEANS_MAX_ITER, KMEANS_TOL)
    found = [(k, fit.iterations, len(fit.centers), cost) for k, (fit, cost) in zip(sizes, runs)]
    return spark.createDataFrame(found, "k int, iterations int, clusters int, cost double")


# --- samples and vector jobs -----------------------------------------------

def sample_k(spark: SparkSession, folder: str, k: int = 10, seed: int = 42) -> DataFrame:
    """``k`` reproducible random valid points, ranked as initial cluster numbers."""
    points = tables.valid_points(spark, folder)
    return _sample_k(points, "point_id", k, seed).select("point_id", "rank", "features")


def _center0(spark, folder) -> list[float]:
    centers = tables.start_centers(spark, folder)
    if 0 not in centers:
        raise ValueError("start_centers has no cluster 0")
    return centers[0]


def offset_from_center(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid point minus saved center 0, element by element."""
    c = _center0(spark, folder)
    points = tables.valid_points(spark, folder)
    return points.select("point_id", V.subtract("features", c).alias("offset"))


def distance_to_center(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance from each valid point to saved center 0."""
    c = _center0(spark, folder)
    flat = tables.valid_points(spark, folder).select("point_id", *V.flat_columns("features", D))
    return flat.select("point_id", F.sqrt(V.sq_dist_flat(c)).alias("distance"))


def write_cluster_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each valid point's nearest saved center as a clustering text line, written as a text folder."""
    work, flat, centers = _flat_and_centers(spark, folder, "write-cluster-text", out)
    assigned = C.assign_nearest(flat, centers).select(
        "point_id", "cluster", V.pack_columns(D).alias("features")
    )
    lines = work.materialize(cluster_text(assigned).select("point_id", "line"), "lines")
    write_lines(lines, work.sub("cluster_text"))
    return lines

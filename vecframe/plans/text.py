"""Named jobs over raw text: labeled lines, point lines and clustering output lines.

Raw line tables are ``(line_id, file_name, line)``; ``line_id`` follows file
order, so a line's position is its rank by ``line_id``. Repeated lines are
separate rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions import vectors as V
from vecframe.functions.hashing import in_sample
from vecframe.operators import binning, classification, clustering as C, metrics
from vecframe.operators.sampling import holdout_split, sample_k
from vecframe.operators.vectors import require_single_length
from vecframe.plans.common import work_dir
from vecframe.sources import tables, text_lines
from vecframe.sources.sinks import cluster_text, read_binned_sets, write_binned_sets, write_lines
from vecframe.storage import WorkDir

LD, PD = text_lines.LABELED_DIMS, text_lines.POINT_DIMS
# Cluster-plot window: how many output lines, by position, get coordinates.
PLOT_LINES = 10_000


def _labeled(spark, folder):
    return text_lines.parse_labeled(tables.table(spark, folder, "collision_lines"))


def _points(spark, folder):
    return text_lines.parse_points(tables.table(spark, folder, "point_lines"))


def read_labeled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Label and 18 features of every valid raw labeled line."""
    return text_lines.valid(_labeled(spark, folder)).select("line_id", "label", "features")


def read_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Name and 8 features of every valid raw point line."""
    return text_lines.valid(_points(spark, folder)).select("line_id", "tag", "features")


def quarantine_bad_labeled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected raw labeled line with the first reason that applies."""
    return text_lines.rejected(_labeled(spark, folder))


def quarantine_bad_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected raw point line with the first reason that applies."""
    return text_lines.rejected(_points(spark, folder))


def read_cluster_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster number and features of every well-formed clustering output line."""
    return text_lines.parse_cluster_lines(tables.table(spark, folder, "cluster_lines"))


def cluster_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Plot coordinates joined to the cluster of the output line at the same position."""
    good = text_lines.parse_cluster_lines(tables.table(spark, folder, "cluster_lines")).select(
        F.col("line_id").alias("coord_id"), "cluster"
    )
    coords = tables.table(spark, folder, "plot_coords").select("coord_id", "x", "y")
    return coords.join(good, "coord_id").select("coord_id", "x", "y", "cluster")


def cluster_plot_points(spark: SparkSession, folder: str, limit: int = PLOT_LINES) -> DataFrame:
    """As :func:`cluster_coordinates`, for the first ``limit`` output lines by position.

    The first ``limit`` lines are a distributed top-k on ``line_id``.
    """
    first = tables.table(spark, folder, "cluster_lines").orderBy("line_id").limit(limit)
    good = text_lines.parse_cluster_lines(first).select(F.col("line_id").alias("coord_id"), "cluster")
    coords = tables.table(spark, folder, "plot_coords").select("coord_id", "x", "y")
    return coords.join(good, "coord_id").select("coord_id", "x", "y", "cluster")


def read_text_folder(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Label and 18 features of every valid line in a folder of raw text files, at any depth.

    Headers and other invalid lines are written to a quarantine with their file and reason.
    """
    work = work_dir(spark, "read-text-folder", out)
    parsed = work.materialize(text_lines.parse_labeled(text_lines.read_lines(spark, path), keep=("file_name",)), "parsed")
    text_lines.rejected(parsed, ("file_name",)).write.mode("errorifexists").parquet(work.sub("quarantine"))
    return text_lines.valid(parsed).select("label", "features")


# --- splitting raw files ------------------------------------------------------

def split_lines(spark: SparkSession, folder: str, work: WorkDir, every: int = 5) -> DataFrame:
    """Every raw labeled line with its split by position."""
    lines = tables.table(spark, folder, "collision_lines")
    return holdout_split(lines, "line_id", work, every)


def split_holdout_files(spark: SparkSession, folder: str, every: int = 5, out: str | None = None) -> DataFrame:
    """Every raw labeled line with test/train by position; both sets written as text folders."""
    work = work_dir(spark, "split-holdout-files", out)
    split = split_lines(spark, folder, work, every).select("line_id", "split", "line")
    for part in ("test", "train"):
        write_lines(split.filter(F.col("split") == part), work.sub(f"{part}_lines"))
    return split


def _discretized(spark, folder, work, bins=64, fraction=0.1, seed=42) -> DataFrame:
    """Binned valid lines of both splits; rejected lines are written to a quarantine."""
    parsed = text_lines.parse_labeled(split_lines(spark, folder, work), keep=("line_id", "file_name", "split"))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    text_lines.rejected(parsed).write.mode("errorifexists").parquet(work.sub("quarantine"))
    good = text_lines.valid(parsed).select("line_id", "split", "label", "features")
    sample = good.filter((F.col("split") == "train") & in_sample("line_id", fraction, seed))
    sample = work.materialize(sample.select(*V.flat_columns("features", LD)), "sample")
    cuts = binning.collect_cuts(binning.fit_cuts(sample, V.flat_names(LD), work, bins))
    binned = binning.apply_bins(good, cuts).select(F.col("line_id").alias("event_id"), "label", "split", "bins")
    write_binned_sets(binned, work.sub("binned"))
    return read_binned_sets(spark, work.sub("binned"))


def discretize_train_test(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw labeled text to 64-bin train and test sets, cuts from a 10% sample of train."""
    work = work_dir(spark, "discretize-train-test", out)
    binned = _discretized(spark, folder, work)
    return binned.select(F.col("event_id").alias("line_id"), "split", "label", "bins")


def discretize_then_naive_bayes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Discretize raw text, hand the binned sets over as files, then score the vote-count classifier."""
    work = work_dir(spark, "discretize-then-vote", out)
    binned = _discretized(spark, folder, work)
    train = binned.filter(F.col("split") == "train")
    test = binned.filter(F.col("split") == "test")
    model = classification.fit_votes(train)
    predicted = classification.predict_votes(model, test, "event_id", keep=["label"])
    return metrics.accuracy(predicted)


def _fit_lines(spark, folder, work, eta, lam, tol, max_iter):
    """Fit on the raw train lines; returns the fit and all valid lines as columns.

    Rejected lines are written to a quarantine, the weights and deltas of every iteration to a history table.
    """
    parsed = text_lines.parse_labeled(split_lines(spark, folder, work), keep=("line_id", "file_name", "split"))
    parsed = work.materialize(parsed, "parsed")
    text_lines.rejected(parsed).write.mode("errorifexists").parquet(work.sub("quarantine"))
    good = text_lines.valid(parsed).filter(F.col("label").isin(0, 1))
    if (found := require_single_length(good)) != LD:
        raise ValueError(f"the fit needs {LD} features, found vectors of length {found}")
    flat = good.select("split", "label", *V.flat_columns("features", LD)).persist(StorageLevel.MEMORY_AND_DISK)
    fit = classification.logistic_fit(flat.filter(F.col("split") == "train"), LD, eta, lam, tol, max_iter)
    classification.history_frame(spark, fit).write.mode("errorifexists").parquet(work.sub("history"))
    return fit, flat


def logistic_history_lines(spark: SparkSession, folder: str, eta: float = 2e-6, lam: float = 0.01,
                           tol: float = 0.075, max_iter: int = 100, out: str | None = None) -> DataFrame:
    """Weights and relative step size after every iteration of the fit on the raw train lines."""
    fit, _ = _fit_lines(spark, folder, work_dir(spark, "logistic-history-lines", out), eta, lam, tol, max_iter)
    return classification.history_frame(spark, fit)


def logistic_regression_accuracy(spark: SparkSession, folder: str, eta: float = 2e-6, lam: float = 0.01,
                                 tol: float = 0.075, max_iter: int = 100, out: str | None = None) -> DataFrame:
    """Fit on the raw train lines, score the raw test lines: ``(iterations, correct, total, accuracy)``.

    Rejected lines are written to a quarantine and the per-iteration weights
    and deltas to a history table.
    """
    work = work_dir(spark, "logistic-regression", out)
    fit, flat = _fit_lines(spark, folder, work, eta, lam, tol, max_iter)
    test = flat.filter(F.col("split") == "test")
    scored = classification.logistic_predict(test, fit.weights)
    return metrics.accuracy(scored).select(
        F.lit(fit.iterations).cast("int").alias("iterations"), "correct", "total", "accuracy"
    )


def score_new_lines(spark: SparkSession, folder: str, eta: float = 2e-6, lam: float = 0.01,
                    tol: float = 0.075, max_iter: int = 100, out: str | None = None) -> DataFrame:
    """Margin and class of every valid line of a new delivery, by a model fitted on all earlier labeled lines.

    Rejected lines of both tables, the final weights and the predictions are written.
    """
    work = work_dir(spark, "score-new-lines", out)
    parsed = {}
    for name in ("collision_lines", "export_lines"):
        parsed[name] = work.materialize(text_lines.parse_labeled(tables.table(spark, folder, name)), name)
        text_lines.rejected(parsed[name]).write.mode("errorifexists").parquet(work.sub(f"quarantine/{name}"))
    known = text_lines.valid(parsed["collision_lines"]).filter(F.col("label").isin(0, 1))
    if (found := require_single_length(known)) != LD:
        raise ValueError(f"the fit needs {LD} features, found vectors of length {found}")
    train = known.select("label", *V.flat_columns("features", LD)).persist(StorageLevel.MEMORY_AND_DISK)
    fit = classification.logistic_fit(train, LD, eta, lam, tol, max_iter)
    train.unpersist()
    weights = spark.createDataFrame(list(enumerate(fit.weights)), "dim int, weight double")
    weights.write.mode("errorifexists").parquet(work.sub("weights"))
    new = text_lines.valid(parsed["export_lines"]).select("line_id", *V.flat_columns("features", LD))
    scored = classification.logistic_predict(new, fit.weights).select("line_id", "margin", "prediction")
    scored.write.mode("errorifexists").parquet(work.sub("predictions"))
    return spark.read.parquet(work.sub("predictions"))


# --- clustering raw point text ------------------------------------------------

def _cluster_points(spark, folder, work, k, seed):
    parsed = _points(spark, folder)
    text_lines.rejected(parsed).write.mode("errorifexists").parquet(work.sub("quarantine"))
    good = work.materialize(
        text_lines.valid(parsed).select("line_id", "features", *V.flat_columns("features", PD)),
        "points", persist=True,
    )
    init = sample_k(good.select("line_id", "features"), "line_id", k, seed).collect()
    centers = {int(r["rank"]): [float(v) for v in r["features"]] for r in init}
    ids = {int(r["rank"]): int(r["line_id"]) for r in init}
    return good, centers, ids


def _write_outputs(spark, work, final, history):
    write_lines(cluster_text(final).select("line"), work.sub("cluster_text"))
    C.history_frame(spark, history).write.mode("errorifexists").parquet(work.sub("history"))


def kmeans_clustering(spark: SparkSession, folder: str, k: int = 10, seed: int = 42, max_iter: int = 15,
                      tol: float = 0.1, out: str | None = None) -> DataFrame:
    """K-means on raw point text from k seeded sample lines; writes cluster text and the trace."""
    work = work_dir(spark, "kmeans-clustering", out)
    good, centers, _ = _cluster_points(spark, folder, work, k, seed)
    fit = C.kmeans(good, centers, PD, max_iter, tol)
    final = work.materialize(
        C.assign_nearest(good, fit.centers).select("line_id", "cluster", "distance", "features"), "assigned"
    )
    _write_outputs(spark, work, final, fit.history)
    return final.select("line_id", "cluster", "distance")


def kmedoids_clustering(spark: SparkSession, folder: str, k: int = 10, seed: int = 42, max_iter: int = 15,
                        tol: float = 1.0, out: str | None = None) -> DataFrame:
    """K-medoids on raw point text from k seeded sample lines; writes cluster text and the trace."""
    work = work_dir(spark, "kmedoids-clustering", out)
    good, centers, ids = _cluster_points(spark, folder, work, k, seed)
    fit = C.kmedoids(good, centers, "line_id", PD, max_iter, tol, init_ids=ids)
    medoid_ids = spark.createDataFrame(sorted(fit.medoid_ids.items()), "cluster int, medoid_id long")
    final = work.materialize(
        C.assign_nearest(good, fit.centers).select("line_id", "cluster", "distance", "features")
        .join(F.broadcast(medoid_ids), "cluster"),
        "assigned",
    )
    _write_outputs(spark, work, final, fit.history)
    return final.select("line_id", "cluster", "medoid_id")

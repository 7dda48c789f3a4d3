"""Named jobs over the parsed event table ``collisions`` (labeled 18-d vectors).

Every job takes a Spark session and the folder holding the input tables; the
optional ``out`` names the folder for intermediate and output tables (by
default a fresh folder under the session's checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions import vectors as V
from vecframe.functions.hashing import in_sample
from vecframe.operators.sampling import holdout_split as split_by_position
from vecframe.operators import binning, classification, metrics
from vecframe.operators.ranking import exact_ranks
from vecframe.operators.vectors import check_dimensions as _check_dimensions
from vecframe.operators.vectors import mean_vectors, require_single_length, sum_vectors as _sum_vectors, unpivot_features as _unpivot
from vecframe.plans.common import events_with_split, flat_events, split_flat_events, valid_flat_events, work_dir
from vecframe.sources import tables
from vecframe.sources.tables import EVENT_DIMS
from vecframe.storage import WorkDir

D = EVENT_DIMS
# Defaults of the logistic fit: step size, penalty, stopping tolerance, step cap.
ETA, LAM, TOL, MAX_ITER = 2e-6, 0.01, 0.075, 100


# --- splits, samples and table checks ------------------------------------------

def holdout_split(spark: SparkSession, folder: str, every: int = 5, out: str | None = None) -> DataFrame:
    """Every distinct event, valid or not, with ``split`` test/train by id position."""
    work = work_dir(spark, "holdout-split", out)
    ids = tables.table(spark, folder, "collisions").select("event_id").distinct()
    return split_by_position(ids, "event_id", work, every).select("event_id", "split")


def sample_fraction(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Distinct event ids in the seeded Bernoulli sample."""
    ids = tables.table(spark, folder, "collisions").select("event_id")
    return ids.filter(in_sample("event_id", fraction, seed)).distinct()


def check_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per feature-vector length (null for a null array)."""
    return _check_dimensions(tables.table(spark, folder, "collisions"))


def quarantine_invalid_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Invalid distinct events with the first reason; clean events go to their own table."""
    work = work_dir(spark, "quarantine-events", out)
    raw = tables.table(spark, folder, "collisions")
    flagged = raw.withColumn("reason", tables.event_problem())
    clean = tables.distinct_events(flagged.filter(F.col("reason").isNull()).drop("reason"))
    clean.write.mode("errorifexists").parquet(work.sub("clean_events"))
    bad = tables.distinct_events(flagged.filter(F.col("reason").isNotNull()).select("event_id", "run_id", "reason"))
    return work.materialize(bad, "invalid_events")


# --- vector jobs -----------------------------------------------------------

def scale_features(spark: SparkSession, folder: str, alpha: float = -2.5) -> DataFrame:
    """Every stored row with its features times ``alpha`` (nulls kept)."""
    raw = tables.table(spark, folder, "collisions")
    return raw.select("event_id", V.scale("features", alpha).alias("scaled"))


def vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row's vector length and Euclidean norm."""
    raw = tables.table(spark, folder, "collisions")
    n = F.when(F.col("features").isNull(), F.lit(None)).otherwise(F.size("features"))
    return raw.select("event_id", n.cast("int").alias("n_values"), V.norm("features").alias("norm"))


def normalize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct events scaled to unit length (null for a zero vector)."""
    events = tables.valid_events(spark, folder, ("event_id", "features"))
    return events.select("event_id", V.unit("features").alias("unit"))


def dot_with_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``w . x`` with the saved weights for each valid distinct event."""
    w = tables.model_weights(spark, folder)
    events = tables.valid_events(spark, folder, ("event_id", "features"))
    flat = events.select("event_id", *V.flat_columns("features", D))
    return flat.select("event_id", V.dot_flat(w).alias("margin"))


def unpivot_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct event and array position, values as stored."""
    raw = tables.distinct_events(tables.table(spark, folder, "collisions").select("event_id", "features"))
    return _unpivot(raw, "event_id").select("event_id", F.col("dim").cast("int"), "value")


def sum_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sums over valid distinct events: ``(dim, total, n)``."""
    events = tables.valid_events(spark, folder, ("event_id", "features"))
    flat = events.select(*V.flat_columns("features", D))
    return _sum_vectors(flat, D).select(F.col("dim").cast("int"), "total", "n")


def sum_vectors_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sums per run: ``(run_id, dim, total, n)``.

    A run holding a large share of the events is summed by every task in
    parallel (partial aggregation), then merged.
    """
    events = tables.valid_events(spark, folder, ("event_id", "run_id", "features"))
    flat = events.select("run_id", *V.flat_columns("features", D))
    return _sum_vectors(flat, D, by=("run_id",)).select("run_id", F.col("dim").cast("int"), "total", "n")


def feature_means_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vector and count per class of valid distinct events."""
    events = tables.valid_events(spark, folder)
    flat = events.select("label", *V.flat_columns("features", D))
    return mean_vectors(flat, D, ("label",)).select("label", "n", "mean")


# --- ranks and cuts ---------------------------------------------------------

def _cells(events: DataFrame) -> DataFrame:
    return _unpivot(events, "event_id")


def rank_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exact 0-based rank of each valid event's value within its dimension."""
    work = work_dir(spark, "rank-features", out)
    cells = _cells(tables.valid_events(spark, folder, ("event_id", "features")))
    ranked = exact_ranks(cells, ["value", "event_id"], work, partition_by=["dim"])
    return ranked.select("event_id", F.col("dim").cast("int"), "value", "rank")


def _cuts(events: DataFrame, work: WorkDir, bins: int) -> dict[int, list[float]]:
    return binning.collect_cuts(binning.fit_cuts(events.select(*V.flat_columns("features", D)), V.flat_names(D), work, bins))


def fit_cuts(spark: SparkSession, folder: str, bins: int = 64, fraction: float = 0.1, seed: int = 42,
             out: str | None = None) -> DataFrame:
    """64-bin equal-frequency cuts per dimension from a seeded sample of valid events."""
    work = work_dir(spark, "fit-cuts", out)
    events = tables.valid_events(spark, folder, ("event_id", "features"))
    sample = events.filter(in_sample("event_id", fraction, seed)).select(*V.flat_columns("features", D))
    return binning.fit_cuts(work.materialize(sample, "sample"), V.flat_names(D), work, bins)


def approx_fit_cuts(spark: SparkSession, folder: str, bins: int = 64, eps: float = 0.001) -> DataFrame:
    """64-bin cuts over all valid events from quantile sketches (rank error <= eps * n)."""
    cells = _cells(tables.valid_events(spark, folder, ("event_id", "features")))
    return binning.approx_fit_cuts(cells, bins, eps)


def apply_bins(spark: SparkSession, folder: str, bins: int = 64, out: str | None = None) -> DataFrame:
    """Valid events as bin numbers, with cuts fitted on every valid event."""
    work = work_dir(spark, "apply-bins", out)
    events = work.materialize(tables.valid_events(spark, folder), "events")
    cuts = _cuts(events, work, bins)
    return binning.apply_bins(events, cuts).select("event_id", "label", "bins")


def discretize_sets(spark: SparkSession, folder: str, bins: int = 64, fraction: float = 0.1,
                    seed: int = 42, out: str | None = None) -> DataFrame:
    """Cuts from a sample of the train events, applied to train and test; both sets written."""
    work = work_dir(spark, "discretize-sets", out)
    events = events_with_split(spark, folder, work).filter("_valid").select("event_id", "split", "label", "features")
    train_sample = events.filter((F.col("split") == "train") & in_sample("event_id", fraction, seed))
    cuts = _cuts(work.materialize(train_sample, "sample"), work, bins)
    binned = binning.apply_bins(events, cuts).select("event_id", "split", "label", "bins")
    for part in ("train", "test"):
        binned.filter(F.col("split") == part).write.mode("errorifexists").parquet(work.sub(f"binned_{part}"))
    return spark.read.parquet(work.sub("binned_train")).unionByName(spark.read.parquet(work.sub("binned_test")))


# --- logistic regression ----------------------------------------------------

def logistic_gradient(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Full-batch gradient at the saved weights over valid distinct events."""
    work = work_dir(spark, "logistic-gradient", out)
    w = tables.model_weights(spark, folder)
    flat = valid_flat_events(spark, folder, work)
    return classification.gradient_frame(flat, w).select(F.col("dim").cast("int"), "gradient")


def _fit(spark, folder, out, job, eta=ETA, lam=LAM, tol=TOL, max_iter=MAX_ITER):
    work = work_dir(spark, job, out)
    train, test = split_flat_events(spark, folder, work)
    fit = classification.logistic_fit(train, D, eta, lam, tol, max_iter)
    return fit, train, test


def logistic_fit(spark: SparkSession, folder: str, out: str | None = None, **params) -> DataFrame:
    """Weights ``(dim, weight)`` after fitting on the train events."""
    fit, _, _ = _fit(spark, folder, out, "logistic-fit", **params)
    return spark.createDataFrame(list(enumerate(fit.weights)), "dim int, weight double")


def logistic_history(spark: SparkSession, folder: str, out: str | None = None, **params) -> DataFrame:
    """Per-iteration ``(iteration, delta, weights)`` of the fit on the train events."""
    fit, _, _ = _fit(spark, folder, out, "logistic-history", **params)
    return classification.history_frame(spark, fit)


def logistic_accuracy(spark: SparkSession, folder: str, out: str | None = None, **params) -> DataFrame:
    """Held-out accuracy of the fitted model: ``(iterations, correct, total, accuracy)``."""
    fit, _, test = _fit(spark, folder, out, "logistic-accuracy", **params)
    scored = classification.logistic_predict(test, fit.weights)
    return metrics.accuracy(scored).select(
        F.lit(fit.iterations).cast("int").alias("iterations"), "correct", "total", "accuracy"
    )


def logistic_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and predicted class with the saved weights for each valid distinct event."""
    w = tables.model_weights(spark, folder)
    events = tables.valid_events(spark, folder)
    flat = events.select("event_id", "label", *V.flat_columns("features", D))
    return classification.logistic_predict(flat, w).select("event_id", "label", "margin", "prediction")


def saved_model_accuracy(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accuracy of the saved weights on the held-out test events."""
    work = work_dir(spark, "saved-model-accuracy", out)
    w = tables.model_weights(spark, folder)
    split = events_with_split(spark, folder, work).filter("_valid AND split = 'test'")
    flat = split.select("label", *V.flat_columns("features", D))
    return metrics.accuracy(classification.logistic_predict(flat, w))


def _vote_accuracy(train: DataFrame, test: DataFrame, work: WorkDir, bins: int) -> DataFrame:
    """Accuracy of the vote-count classifier with cuts and votes from the flat train events."""
    cuts = binning.collect_cuts(binning.fit_cuts(train, V.flat_names(D), work, bins))
    binned = lambda flat: binning.apply_bins(flat.select("event_id", "label", V.pack_columns(D).alias("features")), cuts)
    model = classification.fit_votes(binned(train))
    return metrics.accuracy(classification.predict_votes(model, binned(test), "event_id", keep=["label"]))


def _accuracies(train: DataFrame, test: DataFrame, work: WorkDir, bins: int, fit: classification.LogisticFit) -> DataFrame:
    """Accuracy of both classifiers, fitted on the flat train events: ``(model, correct, total, accuracy)``."""
    logistic = metrics.accuracy(classification.logistic_predict(test, fit.weights))

    votes = _vote_accuracy(train, test, work, bins)
    return logistic.select(F.lit("logistic").alias("model"), "*").unionByName(
        votes.select(F.lit("naive_bayes").alias("model"), "*")
    )


def compare_classifiers(spark: SparkSession, folder: str, bins: int = 64, out: str | None = None) -> DataFrame:
    """Logistic (raw features) and vote-count (64 bins) accuracy on one held-out split."""
    work = work_dir(spark, "compare-classifiers", out)
    train, test = split_flat_events(spark, folder, work)
    return _accuracies(train, test, work, bins, classification.logistic_fit(train, D, ETA, LAM, TOL, MAX_ITER))


def cross_validate_classifiers(spark: SparkSession, folder: str, folds: int = 5, bins: int = 64,
                               out: str | None = None) -> DataFrame:
    """Accuracy of both classifiers on every fold, each fitted on the other folds' events.

    An event's fold is its position among all distinct event ids, modulo the number of folds.
    """
    work = work_dir(spark, "cross-validate", out)
    raw = tables.table(spark, folder, "collisions").select("event_id", "label", "features")
    ranked = exact_ranks(tables.distinct_events(raw).withColumn("_valid", tables.valid_event()), ["event_id"], work, rank_col="_at")
    valid = ranked.filter("_valid").withColumn("fold", F.pmod("_at", F.lit(folds)).cast("int"))
    require_single_length(valid)
    flat = flat_events(valid, ("event_id", "label", "fold"))
    fits = classification.logistic_fits(flat, D, "fold", range(folds), ETA, LAM, TOL, MAX_ITER)
    found = []
    for fold, fit in enumerate(fits):
        scores = _accuracies(flat.filter(F.col("fold") != fold), flat.filter(F.col("fold") == fold), work, bins, fit)
        found += [(r["model"], fold, r["correct"], r["total"], r["accuracy"]) for r in scores.collect()]
    flat.unpersist()
    return spark.createDataFrame(found, "model string, fold int, correct long, total long, accuracy double")


def choose_bins(spark: SparkSession, folder: str, choices: tuple[int, ...] = (2, 4, 8, 16, 32, 64, 128, 256), out: str | None = None) -> DataFrame:
    """Held-out accuracy of the vote-count classifier for several numbers of bins: ``(bins, correct, total, accuracy)``.

    Cuts come from all train events. A number of bins beyond that of train events gives no row.
    All numbers of bins share the passes over the events: these are binned and counted once, by the cuts of all
    together, and every classifier's bins and votes follow from that.
    """
    work = work_dir(spark, "choose-bins", out)
    train, test = split_flat_events(spark, folder, work)
    most, found = train.count(), []
    if choices := [b for b in choices if b <= most]:
        fitted = binning.fit_cuts_of_each(train, V.flat_names(D), work, choices)
        cuts = {b: binning.collect_cuts(fitted.filter(F.col("bins") == b)) for b in choices}
        fine = binning.common_cuts(list(cuts.values()))
        binned = binning.apply_bins(train.unionByName(test).select("event_id", "label", "split", V.pack_columns(D).alias("features")), fine)
        binned = work.materialize(binned, "binned", persist=True)
        votes = work.materialize(classification.vote_table(binned.filter("split = 'train'")), "votes")
        for b in choices:
            bin_of = lambda dim, fine_bin: binning.coarser_bin(fine, cuts[b], dim, fine_bin)
            own = F.coalesce(*(F.when(F.col("dim") == j, bin_of(j, F.col("bin"))) for j in range(D)))
            model = classification.stored_votes(votes.withColumn("bin", own).groupBy("label", "dim", "bin").agg(F.sum("n").alias("n")))
            held_out = binned.filter("split = 'test'").select("event_id", "label", F.array(*(bin_of(j, F.get("bins", F.lit(j))) for j in range(D))).alias("bins"))
            found.append((b, *metrics.accuracy(classification.predict_votes(model, held_out, "event_id", keep=["label"])).first()))
        binned.unpersist()
    return spark.createDataFrame(found, "bins int, correct long, total long, accuracy double")


def tune_logistic(spark: SparkSession, folder: str, factors: tuple[float, ...] = (0.03, 0.1, 0.3), tols: tuple[float, ...] = (0.075, 0.01),
                  every: int = 5, out: str | None = None) -> DataFrame:
    """Choose the step size and tolerance of the logistic fit on validation events; the chosen weights are written.

    By position among all event ids, one of ``every`` events is for the test, the next for validation and the rest for training.
    The step is ``factor`` over the number of train events. Most validation events predicted right wins, then fewest
    iterations, the smallest factor and the largest tolerance. Only the chosen row has a test accuracy.
    """
    work = work_dir(spark, "tune-logistic", out)
    raw = tables.table(spark, folder, "collisions").select("event_id", "label", "features")
    distinct = tables.distinct_events(raw).withColumn("_valid", tables.valid_event())
    place = F.pmod("_at", F.lit(every)).cast("int").alias("place")
    flat = flat_events(exact_ranks(distinct, ["event_id"], work, rank_col="_at").filter("_valid").select("label", "features", place), ("label", "place"))
    train, validation, test = flat.filter("place > 1"), flat.filter("place = 1"), flat.filter("place = 0")
    n = train.count()
    tried = []
    for factor in factors:
        for tol in tols:
            fit = classification.logistic_fit(train, D, factor / max(1, n), LAM, tol, MAX_ITER)
            correct, total, accuracy = metrics.accuracy(classification.logistic_predict(validation, fit.weights)).first()
            tried.append(((-correct, fit.iterations, factor, -tol), fit, total, accuracy))
    best = min(tried, key=lambda t: t[0])
    weights = spark.createDataFrame(list(enumerate(best[1].weights)), "dim int, weight double")
    weights.write.mode("errorifexists").parquet(work.sub("weights"))
    tested = metrics.accuracy(classification.logistic_predict(test, best[1].weights)).first()["accuracy"]
    flat.unpersist()
    rows = [(factor, -tol, iterations, -correct, total, accuracy, t is best, tested if t is best else None)
            for t in tried for (correct, iterations, factor, tol), _, total, accuracy in [t]]
    return spark.createDataFrame(
        rows, "factor double, tol double, iterations int, correct long, total long, accuracy double, chosen boolean, test_accuracy double")

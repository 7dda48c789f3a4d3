"""Named jobs over the discretized hand-off table ``binned_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators import binning, classification, metrics
from vecframe.plans.common import work_dir
from vecframe.sources import tables
from vecframe.sources.sinks import read_binned_sets, write_binned_sets

DIMS, BINS = 18, 64


def class_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each class among the train rows."""
    train, _ = tables.binned_sets(spark, folder)
    return classification.class_priors(train)


def feature_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed share of each bin per class and dimension among the train rows."""
    train, _ = tables.binned_sets(spark, folder)
    return classification.feature_likelihoods(train)


def training_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows, distinct classes and the widest bins array."""
    train, _ = tables.binned_sets(spark, folder)
    return classification.training_profile(train)


def naive_bayes_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Vote-count prediction and winning vote count for every test row."""
    train, test = tables.binned_sets(spark, folder)
    model = classification.fit_votes(train)
    return classification.predict_votes(model, test, "event_id").select("event_id", "prediction", "votes")


def naive_bayes_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the vote-count classifier."""
    train, test = tables.binned_sets(spark, folder)
    model = classification.fit_votes(train)
    predicted = classification.predict_votes(model, test, "event_id", keep=["label"])
    return metrics.accuracy(predicted)


def bin_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per dimension and bin over both splits, empty bins included."""
    return binning.bin_occupancy(tables.table(spark, folder, "binned_events"), DIMS, BINS)


def binned_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the train and test sets to a new folder and read them back."""
    work = work_dir(spark, "binned-round-trip", out)
    df = tables.table(spark, folder, "binned_events").select("event_id", "label", "split", "bins")
    write_binned_sets(df, work.sub("binned"))
    return read_binned_sets(spark, work.sub("binned")).select("event_id", "label", "split", "bins")

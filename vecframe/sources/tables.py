"""Loaders for the stored tables the jobs consume.

Each loader reads one Parquet table from a folder, prunes it to the columns
a job needs, and applies the table's cleaning rules:

* events (labeled feature vectors): a valid event has label 0 or 1 and
  exactly ``d`` non-null finite features; rows sharing an ``event_id`` are
  delivery copies and count once;
* points (unlabeled feature vectors): exactly ``d`` non-null finite features;
  rows sharing a ``point_id`` are copies.

Validity is checked before de-duplication, so copies of invalid rows never
reach the shuffle. De-duplication is an aggregate with a map-side partial
step, so an id delivered many times collapses before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions.vectors import finite_vector, flat_columns, pack_columns, vector_problem

EVENT_DIMS = 18
POINT_DIMS = 8
EMBEDDING_DIMS = 64


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def event_problem(label: str = "label", features: str = "features", d: int = EVENT_DIMS):
    """First reason an event cannot enter training or scoring, else null."""
    lab = F.col(label)
    return (
        F.when(lab.isNull(), F.lit("null_label"))
        .when(~lab.isin(0, 1), F.lit("bad_label"))
        .otherwise(vector_problem(features, d))
    )


def valid_event(label: str = "label", features: str = "features", d: int = EVENT_DIMS):
    return F.coalesce(F.col(label).isin(0, 1), F.lit(False)) & finite_vector(features, d)


def distinct_events(df: DataFrame, id_col: str = "event_id") -> DataFrame:
    """One row per id; copies are identical, so any one of them is kept."""
    return df.dropDuplicates([id_col])


def _distinct_vectors(df: DataFrame, id_col: str, d: int) -> DataFrame:
    """One row per id. The features are columns meanwhile, so that a hash aggregate can hold them and nothing is sorted."""
    if "features" not in df.columns:
        return df.dropDuplicates([id_col])
    rest = [c for c in df.columns if c != "features"]
    return df.select(*rest, *flat_columns("features", d, "_x")).dropDuplicates([id_col]).select(*rest, pack_columns(d, "_x").alias("features"))


def valid_events(
    spark: SparkSession, folder: str, columns: tuple[str, ...] = ("event_id", "label", "features"),
    d: int = EVENT_DIMS,
) -> DataFrame:
    """Valid distinct events of ``collisions`` with the requested columns."""
    raw = table(spark, folder, "collisions")
    return _distinct_vectors(raw.filter(valid_event(d=d)).select(*dict.fromkeys(("event_id", *columns))), "event_id", d).select(*columns)


def valid_points(
    spark: SparkSession, folder: str, columns: tuple[str, ...] = ("point_id", "features"),
    d: int = POINT_DIMS,
) -> DataFrame:
    """Valid distinct points of ``points`` with the requested columns."""
    raw = table(spark, folder, "points")
    valid = raw.filter(finite_vector("features", d)).select(*dict.fromkeys(("point_id", *columns)))
    return _distinct_vectors(valid, "point_id", d).select(*columns)


def valid_embeddings(spark: SparkSession, folder: str, d: int = EMBEDDING_DIMS) -> DataFrame:
    """``(vec_id, label, features)`` for embeddings with ``d`` finite values, as doubles."""
    raw = table(spark, folder, "embeddings").select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("features")
    )
    return raw.filter(finite_vector("features", d))


def start_centers(spark: SparkSession, folder: str) -> dict[int, list[float]]:
    """The saved initial centers, keyed by cluster number (a fixed small table)."""
    rows = table(spark, folder, "start_centers").select("cluster", "center").collect()
    return {int(r["cluster"]): [float(v) for v in r["center"]] for r in rows}


def model_weights(spark: SparkSession, folder: str) -> list[float]:
    """The saved logistic weights in dimension order (a fixed small table)."""
    rows = table(spark, folder, "model_weights").select("dim", "weight").collect()
    by_dim = {int(r["dim"]): float(r["weight"]) for r in rows}
    if sorted(by_dim) != list(range(len(by_dim))):
        raise ValueError(f"model weights must cover dims 0..n-1, got {sorted(by_dim)}")
    return [by_dim[j] for j in range(len(by_dim))]


def binned_sets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of ``binned_events``: ``(event_id, label, bins)``."""
    df = table(spark, folder, "binned_events")
    cols = ("event_id", "label", "bins")
    return (
        df.filter(F.col("split") == "train").select(*cols),
        df.filter(F.col("split") == "test").select(*cols),
    )

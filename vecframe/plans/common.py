"""Shared preparation steps for the named jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions.vectors import finite_vector, flat_columns, flat_names
from vecframe.operators.sampling import holdout_split
from vecframe.sources import tables
from vecframe.sources.tables import EVENT_DIMS, POINT_DIMS
from vecframe.storage import WorkDir


def work_dir(spark: SparkSession, job: str, out: str | None) -> WorkDir:
    return WorkDir(spark, job, out)


def events_with_split(spark: SparkSession, folder: str, work: WorkDir, every: int = 5) -> DataFrame:
    """Every distinct event with its split; the table is written once.

    Positions count all distinct ids, valid or not, in ascending id order.
    Carrying the rows through the ranking avoids a join back to the events.
    """
    raw = tables.table(spark, folder, "collisions").select("event_id", "label", "features")
    distinct = tables.distinct_events(raw).withColumn("_valid", tables.valid_event())
    return holdout_split(distinct, "event_id", work, every)


def flat_events(df: DataFrame, keep: tuple[str, ...] = ("event_id", "label"), d: int = EVENT_DIMS,
                persist: bool = True) -> DataFrame:
    flat = df.select(*keep, *flat_columns("features", d))
    return flat.persist(StorageLevel.MEMORY_AND_DISK) if persist else flat


def split_flat_events(spark: SparkSession, folder: str, work: WorkDir) -> tuple[DataFrame, DataFrame]:
    """Valid train and test events as flat columns, cached for iterative fits."""
    split = events_with_split(spark, folder, work).filter("_valid")
    flat = flat_events(split, ("event_id", "label", "split"))
    return flat.filter(F.col("split") == "train"), flat.filter(F.col("split") == "test")


def valid_flat_events(spark: SparkSession, folder: str, work: WorkDir,
                      keep: tuple[str, ...] = ("event_id", "label")) -> DataFrame:
    raw = tables.table(spark, folder, "collisions").filter(tables.valid_event())
    # Copies are dropped after the arrays are columns, which a hash aggregate can hold.
    flat = tables.distinct_events(raw.select(*dict.fromkeys((*keep, "event_id")), *flat_columns("features", EVENT_DIMS)))
    return work.materialize(flat.select(*keep, *flat_names(EVENT_DIMS)), "events", persist=True)


def valid_flat_points(spark: SparkSession, folder: str, work: WorkDir) -> DataFrame:
    raw = tables.table(spark, folder, "points").filter(finite_vector("features", POINT_DIMS))
    flat = raw.select("point_id", *flat_columns("features", POINT_DIMS)).dropDuplicates(["point_id"])
    return work.materialize(flat, "points", persist=True)

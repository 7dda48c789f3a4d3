"""Structured Streaming versions of ingestion, scoring and running totals.

Every job reads a folder of Parquet files as they land (``readStream``), so
files are taken in arrival order, ``max_files`` per micro-batch. Each job
keeps its progress in a checkpoint folder: stopping and restarting with the
same checkpoint neither loses nor repeats input.

Outputs and their exactly-once guarantees:

* append-only results (parsed lines, assignments, scores) go to Parquet file
  sinks, whose commit log hides files of unfinished batches;
* running totals (daily counts, per-run sums, vote counts) are kept as what every
  batch adds to them: one row per group that it touches, tagged with the batch id.
  Readers add these up. A replayed batch writes its rows again, of which readers
  take one per group and batch, so nothing counts twice. The stream itself
  keeps no totals in its state.

Redelivered copies are dropped by streaming de-duplication. Copies and late
events may arrive any time later, in any order, and none may be lost, so the ids
seen are kept for good. That state lives on disk: unless the session names
another state store, the jobs set RocksDB, which then saves what a batch changed instead
of whole files for every share of the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vecframe.functions.vectors import dot_flat, flat_columns, flat_names
from vecframe.operators import binning
from vecframe.operators.classification import margin_prediction, vote_table
from vecframe.operators.clustering import assign_nearest
from vecframe.sources import tables, text_lines
from vecframe.storage import WorkDir

MICROS_PER_DAY = 86_400_000_000
VOTE_KEYS = ["label", "dim", "bin"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHARES = "spark.sql.shuffle.partitions"
SAVE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int) -> DataFrame:
    if spark.conf.get(STATE_STORE, IN_MEMORY) == IN_MEMORY:
        spark.conf.set(STATE_STORE, ON_DISK)
        spark.conf.set(SAVE_CHANGES, "true")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def _start(df: DataFrame, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a stream whose state has at most two shares per core.

    Every batch opens and saves each share, however few rows it has, and their number stays
    for good. A stream takes over the session's settings when it starts.
    """
    conf, cores = df.sparkSession.conf, df.sparkSession.sparkContext.defaultParallelism
    before = conf.get(SHARES)
    conf.set(SHARES, str(min(int(before), 2 * cores)))
    try:
        return writer.outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(SHARES, before)


def _file_sink(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return _start(df, df.writeStream.format("parquet").option("path", path), checkpoint)


def _totals_sink(df: DataFrame, keys: Sequence[str], totals: Sequence[Column], path: str, checkpoint: str) -> StreamingQuery:
    """Append what each batch of ``df`` adds to the ``totals`` of the groups ``keys``: sums or counts."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*keys).agg(*totals)
        added.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return _start(df, df.writeStream.foreachBatch(write_batch), checkpoint)


def total_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current totals of each group of a totals sink: the sum over batches, each taken once."""
    added = spark.read.parquet(path)
    values = [c for c in added.columns if c not in (*keys, "batch_id")]
    once = added.groupBy(*keys, "batch_id").agg(*[F.max(v).alias(v) for v in values])
    return once.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# --- jobs ------------------------------------------------------------------

def ingest_labeled_lines(
    spark: SparkSession, source: str, schema: T.StructType, lines_sink: str, quarantine_sink: str,
    checkpoint: str, max_files: int = 1,
) -> list[StreamingQuery]:
    """Parse arriving raw labeled lines: valid rows to one sink, rejects with reasons to another."""
    parsed = text_lines.parse_labeled(_source(spark, source, schema, max_files))
    good = text_lines.valid(parsed).select("line_id", "label", "features")
    bad = text_lines.rejected(parsed)
    return [
        _file_sink(good, lines_sink, f"{checkpoint}/lines"),
        _file_sink(bad, quarantine_sink, f"{checkpoint}/quarantine"),
    ]


def assign_point_lines(
    spark: SparkSession, source: str, schema: T.StructType, centers: dict[int, list[float]],
    sink: str, quarantine_sink: str, checkpoint: str, max_files: int = 1, d: int = tables.POINT_DIMS,
) -> list[StreamingQuery]:
    """Nearest fixed center for each arriving valid raw point line; rejects with reasons go to another sink."""
    parsed = text_lines.parse_points(_source(spark, source, schema, max_files), d)
    flat = text_lines.valid(parsed).select("line_id", *flat_columns("features", d))
    return [
        _file_sink(assign_nearest(flat, centers).select("line_id", "cluster", "distance"), sink, f"{checkpoint}/assigned"),
        _file_sink(text_lines.rejected(parsed), quarantine_sink, f"{checkpoint}/quarantine"),
    ]


def assign_points(
    spark: SparkSession, source: str, schema: T.StructType, centers: dict[int, list[float]],
    sink: str, checkpoint: str, max_files: int = 1, d: int = tables.POINT_DIMS,
) -> StreamingQuery:
    """Nearest fixed center for each arriving valid point, once per point id."""
    stream = _source(spark, source, schema, max_files)
    valid = stream.filter(tables.finite_vector("features", d)).select("point_id", "features")
    first = valid.dropDuplicates(["point_id"])
    flat = first.select("point_id", *flat_columns("features", d))
    assigned = assign_nearest(flat, centers).select("point_id", "cluster", "distance")
    return _file_sink(assigned, sink, checkpoint)


def score_events(
    spark: SparkSession, source: str, schema: T.StructType, weights: Sequence[float],
    sink: str, checkpoint: str, max_files: int = 1, d: int = tables.EVENT_DIMS,
) -> StreamingQuery:
    """Margin and prediction with fixed weights for each arriving valid event, once per id."""
    stream = _source(spark, source, schema, max_files)
    valid = stream.filter(tables.valid_event(d=d)).select("event_id", "features")
    first = valid.dropDuplicates(["event_id"])
    flat = first.select("event_id", *flat_columns("features", d))
    scored = flat.select("event_id", dot_flat(weights).alias("margin"))
    return _file_sink(scored.withColumn("prediction", margin_prediction(F.col("margin"))), sink, checkpoint)


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def daily_class_counts(
    spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
    max_files: int = 1, d: int = tables.EVENT_DIMS,
) -> StreamingQuery:
    """Running count of valid distinct events per UTC day of event time and label."""
    stream = _source(spark, source, schema, max_files)
    valid = stream.filter(tables.valid_event(d=d)).select("event_id", "label", "recorded_at")
    first = valid.dropDuplicates(["event_id"])
    days = first.select(utc_day(F.col("recorded_at")).alias("day"), "label")
    return _totals_sink(days, ["day", "label"], [F.count(F.lit(1)).alias("n")], sink, checkpoint)


def read_daily_class_counts(spark: SparkSession, sink: str) -> DataFrame:
    return total_per_key(spark, sink, ["day", "label"]).select("day", "label", "n")


def run_feature_sums(
    spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
    max_files: int = 1, d: int = tables.EVENT_DIMS,
) -> StreamingQuery:
    """Running element-wise feature sums and counts per run over valid distinct events.

    The aggregation merges partial sums per task before they are shuffled, so
    a run with a large share of the events does not concentrate work.
    """
    stream = _source(spark, source, schema, max_files)
    valid = stream.filter(tables.valid_event(d=d)).select("event_id", "run_id", "features")
    first = valid.dropDuplicates(["event_id"])
    flat = first.select("run_id", *flat_columns("features", d))
    sums = [*[F.sum(n).alias(n) for n in flat_names(d)], F.count(F.lit(1)).alias("n")]
    return _totals_sink(flat, ["run_id"], sums, sink, checkpoint)


def read_run_feature_sums(spark: SparkSession, sink: str, d: int = tables.EVENT_DIMS) -> DataFrame:
    totals = total_per_key(spark, sink, ["run_id"])
    cells = F.array(*[F.struct(F.lit(j).alias("dim"), F.col(f"x{j}").alias("total")) for j in range(d)])
    return totals.select("run_id", F.inline(cells), "n")


def start_vote_counts(lines: DataFrame, model: str, work: WorkDir, bins: int = binning.DEFAULT_BINS, d: int = text_lines.LABELED_DIMS) -> None:
    """Write what a vote-count classifier starts from below ``model``: cuts from all valid ``lines``, and their counts.

    Fails if ``model`` exists, so that no later run can change the cuts under counts made with them.
    """
    good = text_lines.valid(text_lines.parse_labeled(lines, d, ())).select("label", *flat_columns("features", d))
    good = work.materialize(good, "lines")
    cuts = binning.fit_cuts(good, flat_names(d), work, bins)
    cuts.coalesce(1).write.mode("errorifexists").parquet(f"{model}/cuts")
    binned = binning.apply_bins(good, binning.collect_cuts(cuts), F.array(*flat_names(d)))
    first = vote_table(binned)
    first.write.mode("errorifexists").parquet(f"{model}/first")
    # The table of added counts starts empty, so the model can be read before any line arrives.
    first.withColumn("batch_id", F.lit(0).cast("long")).limit(0).write.mode("errorifexists").parquet(f"{model}/arrived")
    work.discard(good)


def update_vote_counts(
    spark: SparkSession, source: str, schema: T.StructType, model: str, quarantine_sink: str,
    checkpoint: str, max_files: int = 1, d: int = text_lines.LABELED_DIMS,
) -> list[StreamingQuery]:
    """Add arriving raw labeled lines to the counts below ``model``; rejects with reasons go to another sink.

    The cuts stay as :func:`start_vote_counts` wrote them and no earlier line is read again. Repeated lines all count.
    """
    parsed = text_lines.parse_labeled(_source(spark, source, schema, max_files), d)
    cuts = binning.collect_cuts(spark.read.parquet(f"{model}/cuts"))
    binned = binning.apply_bins(text_lines.valid(parsed), cuts).select("label", F.posexplode("bins").alias("dim", "bin"))
    return [
        _totals_sink(binned, VOTE_KEYS, [F.count(F.lit(1)).alias("n")], f"{model}/arrived", f"{checkpoint}/counts"),
        _file_sink(text_lines.rejected(parsed), quarantine_sink, f"{checkpoint}/quarantine"),
    ]


def read_vote_counts(spark: SparkSession, model: str) -> DataFrame:
    """``(label, dim, bin, n)`` over the first lines and all that have been added since."""
    first = spark.read.parquet(f"{model}/first")
    counts = first.union(total_per_key(spark, f"{model}/arrived", VOTE_KEYS).select(first.columns))
    return counts.groupBy(*VOTE_KEYS).agg(F.sum("n").alias("n"))

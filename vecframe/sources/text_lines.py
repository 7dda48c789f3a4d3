"""Readers for raw comma-separated line tables ``(line_id, file_name, line)``.

Each reader returns every line with its parse result; :func:`valid` and
:func:`rejected` split that into the clean rows and the quarantine with a
reason per line, so together they partition the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecframe.functions.text import parse_cluster_line, parse_labeled_lines, parse_point_lines
from vecframe.storage import WorkDir, broadcast_if_small

LABELED_DIMS = 18
POINT_DIMS = 8


# How many tasks list the folders below a path.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The text files below ``path``, listed by a few tasks per core: one task for each folder costs far more than its listing."""
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.option("recursiveFileLookup", "true").text(path)
    finally:
        spark.conf.set(LISTING, before)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)`` of every text file below ``path``; LF, CR and CRLF end a line."""
    files = _files(spark, path)
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def number_lines(spark: SparkSession, path: str, work: WorkDir) -> DataFrame:
    """``(position, file_name, line)``: every line below ``path`` with its 0-based number over all files, by file path.

    Large files are read in blocks by several tasks. Each task numbers the lines that it reads; the lines of
    the blocks before give every block its start. LF, CR and CRLF end a line, and blank lines count.
    """
    files = _files(spark, path)
    read = files.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    read = work.materialize(read, "lines")
    blocks = read.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")
    starts = blocks.select("file_name", "_block", shift.alias("_shift"))
    return read.join(broadcast_if_small(starts), ["file_name", "_block"]).select((F.col("_at") + F.col("_shift")).alias("position"), "file_name", "line")


def parse_labeled(lines: DataFrame, d: int = LABELED_DIMS, keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """``keep`` columns plus ``label``, ``features`` and ``reason`` (null when valid)."""
    return parse_labeled_lines(lines, d, keep)


def parse_points(lines: DataFrame, d: int = POINT_DIMS, keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """``keep`` columns plus ``tag``, ``features`` and ``reason`` (null when valid)."""
    return parse_point_lines(lines, d, keep)


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def parse_cluster_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Good clustering output lines as ``keep + (cluster, features)``."""
    p = parse_cluster_line("line").alias("_p")
    return lines.select(*keep, p).filter(F.col("_p").isNotNull()).select(*keep, "_p.cluster", "_p.features")

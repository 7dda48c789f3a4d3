"""File sinks and their readers.

Every writer refuses to replace an existing folder, so a re-run can never
silently overwrite the output of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecframe.functions.text import format_cluster_line, parse_cluster_line

BINNED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("bins", T.ArrayType(T.IntegerType())),
    ]
)


def write_binned_sets(df: DataFrame, path: str, split_col: str = "split") -> None:
    """Write the train rows to ``path/train`` and the test rows to ``path/test`` as Parquet."""
    for part in ("train", "test"):
        df.filter(F.col(split_col) == part).write.mode("errorifexists").parquet(f"{path}/{part}")


def read_binned_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read back both sets written by :func:`write_binned_sets`."""
    reader = spark.read.schema(BINNED_SCHEMA)
    return reader.parquet(f"{path}/train").unionByName(reader.parquet(f"{path}/test"))


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one string column as a text folder, one line per row."""
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def cluster_text(df: DataFrame, cluster_col: str = "cluster", features: str = "features") -> DataFrame:
    """``df`` plus ``line``: the clustering text form of each row."""
    return df.withColumn("line", format_cluster_line(cluster_col, features))


def read_cluster_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse a clustering text folder into ``(cluster, features)``; broken lines are skipped."""
    lines = spark.read.text(path)
    parsed = lines.select(parse_cluster_line("value").alias("p")).filter(F.col("p").isNotNull())
    return parsed.select("p.cluster", "p.features")

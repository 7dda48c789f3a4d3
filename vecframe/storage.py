"""Shared storage for intermediate tables and size-checked broadcasts.

Iterative fits and exact ranking cut their lineage by writing a table once and
reading it back. Those tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so a lost executor never loses them. A session
without that setting gets a private folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a model-sized table that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "vecframe writes its intermediate tables there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vecframe-checkpoints-"))
    return sc.getCheckpointDir()


class WorkDir:
    """Where one job keeps its intermediate tables and its outputs.

    Intermediate tables go to a fresh folder under the shared checkpoint folder.
    Outputs go to exactly ``out``, so a second run into the same place fails; without
    ``out`` they go to the fresh folder too.
    """

    def __init__(self, spark: SparkSession, job: str, out: str | None = None):
        self.spark = spark
        self.path = f"{checkpoint_root(spark).rstrip('/')}/vecframe/{job}-{uuid.uuid4().hex[:12]}"
        self.out = self.path if out is None else out.rstrip("/")
        self._written: dict[int, tuple[DataFrame, str]] = {}

    def sub(self, name: str) -> str:
        """The place of an output."""
        return f"{self.out}/{name}"

    def materialize(self, df: DataFrame, name: str, persist: bool = False) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back.

        The read-back table has a lineage of one scan, so recomputing a lost
        partition never repeats the shuffles that built it.
        """
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        out = self.spark.read.parquet(path)
        if persist:
            out = out.persist(StorageLevel.MEMORY_AND_DISK)
        self._written[id(out)] = (out, path)
        return out

    def discard(self, df: DataFrame) -> None:
        """Delete a table that :meth:`materialize` returned and that nothing reads any more."""
        written, path = self._written.pop(id(df), (None, None))
        if written is not None:
            written.unpersist()
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger tables shuffle."""
    return F.broadcast(df) if df.count() <= limit else df

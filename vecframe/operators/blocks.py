"""Tables of numbers as blocks of rows, for fits that read the same rows many times.

A block is one matrix of doubles, so a pass costs a few array operations per block instead of
work per value, and one pass can serve several models at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns as cached blocks, one row each; rows with a null in any of them are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns])
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], names=["block"])

    filled = df.select(*(F.col(c).cast("double").alias(c) for c in columns)).filter(" AND ".join(f"`{c}` IS NOT NULL" for c in columns))
    return filled.mapInArrow(run, "block binary").persist(StorageLevel.MEMORY_AND_DISK)


def total(blocks: DataFrame, width: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``of_rows(matrix)``, a flat array of fixed length, over all blocks of ``width`` columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = of_rows(np.zeros((0, width)))
        for b in batches:
            for block in b.column(0):
                found = found + of_rows(np.frombuffer(block.as_buffer()).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array([found.tolist()], pa.list_(pa.float64()))], names=["found"])

    parts = [r["found"] for r in blocks.mapInArrow(run, "found array<double>").collect()]
    return np.sum(parts, axis=0) if parts else of_rows(np.zeros((0, width)))

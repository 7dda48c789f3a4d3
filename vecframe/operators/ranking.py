"""Exact 0-based ranks and positions over a whole table, without a single-task sort.

A window partitioned only by a small key (or by nothing) sends each group
to one task. Instead:

1. range-partition the rows on ``(group, order)`` keys and sort each
   partition; partition ``p`` then holds a contiguous, ordered key range;
2. in the same pass, record each row's partition id and its offset within
   the partition (a row count, or a running weight sum when rows carry
   weights), and write the result once;
3. aggregate that table to one row per (partition, group): the group's first
   offset in the partition and its total;
4. a running sum over that small table gives each block's starting rank;
   a join back adds it to every row.

The ranks are exact. Keys should be unique, or carry a weight column after
pre-aggregating repeats, so that no single key can overload one range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecframe.storage import WorkDir, broadcast_if_small

_PID = "_rank_pid"
_LOCAL = "_rank_local"
_WEIGHT = "_rank_weight"


def exact_ranks(
    df: DataFrame,
    order_by: Sequence[str],
    work: WorkDir,
    partition_by: Sequence[str] = (),
    weight: str | None = None,
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: how many rows (or how much weight) sort before each row.

    Ranks restart at 0 for every combination of ``partition_by`` values and
    follow ascending ``order_by``. With ``weight``, a row's rank is the sum of
    the weights of the rows strictly before it.
    """
    keys = [*partition_by, *order_by]
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # into one task; merged ranges stay in key order, so the offsets still hold.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    staged = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
    )
    if weight is None:
        staged = staged.withColumn(_WEIGHT, F.lit(1).cast("long")).withColumn(
            _LOCAL,
            F.monotonically_increasing_id()
            - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
    else:
        staged = staged.withColumn(_WEIGHT, F.col(weight).cast("long"))
        weight_name, local_name = _WEIGHT, _LOCAL

        def running_offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Exclusive running sum of the weights, carried across the partition's batches.
            acc = 0
            for pdf in batches:
                w = pdf[weight_name].astype("int64")
                pdf[local_name] = acc + w.cumsum() - w
                acc += int(w.sum())
                yield pdf

        schema = T.StructType(
            staged.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)]
        )
        staged = staged.mapInPandas(running_offsets, schema)
    table = work.materialize(staged, f"ranked-{rank_col}")

    blocks = table.groupBy(_PID, *partition_by).agg(
        F.min(_LOCAL).alias("_base"), F.sum(_WEIGHT).alias("_total")
    )
    w = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "_start", F.coalesce(F.sum("_total").over(w), F.lit(0)).cast("long")
    ).select(_PID, *partition_by, (F.col("_start") - F.col("_base")).alias("_shift"))
    # The block table has at most one row per (task range, group), so the ranked rows rarely move again.
    ranked = table.join(broadcast_if_small(blocks), [_PID, *partition_by])
    return ranked.withColumn(rank_col, F.col(_LOCAL) + F.col("_shift")).drop(
        _PID, _LOCAL, _WEIGHT, "_shift"
    )

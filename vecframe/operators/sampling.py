"""Train/test splits and reproducible samples.

All three are independent of storage order and partitioning:

* :func:`holdout_split` uses each id's exact position among all ids;
* :func:`sample_fraction` keeps rows whose seeded hash falls below a bound;
* :func:`sample_k` takes the k smallest ``(hash, id)`` pairs, a distributed
  top-k (each task keeps k candidates, the driver merges ``k * tasks`` rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecframe.functions.hashing import in_sample, seeded_hash
from vecframe.operators.ranking import exact_ranks
from vecframe.storage import WorkDir


def holdout_split(
    df: DataFrame, id_col: str, work: WorkDir, every: int = 5, split_col: str = "split"
) -> DataFrame:
    """Mark rows whose 0-based position by ascending ``id_col`` is a multiple of ``every`` as test.

    ``id_col`` must be unique in ``df``; the rest go to ``'train'``.
    """
    ranked = exact_ranks(df, [id_col], work, rank_col="_position")
    return ranked.withColumn(
        split_col,
        F.when(F.pmod(F.col("_position"), F.lit(every)) == 0, F.lit("test")).otherwise(
            F.lit("train")
        ),
    ).drop("_position")


def sample_fraction(df: DataFrame, id_col: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample: rows with ``hash(seed, id) < fraction * 2^32``."""
    return df.filter(in_sample(id_col, fraction, seed))


def sample_k(
    df: DataFrame, id_col: str, k: int = 10, seed: int = 42, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` rows with the smallest ``(hash(seed, id), id)``, ranked 0..k-1."""
    h = seeded_hash(id_col, seed)
    top = df.withColumn("_h", h).orderBy("_h", id_col).limit(k)
    order = Window.orderBy("_h", id_col)
    return top.withColumn(rank_col, (F.row_number().over(order) - 1).cast("int")).drop("_h")

"""Table-level operations on feature-vector columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.functions.vectors import flat_columns, flat_names


def unpivot_features(
    df: DataFrame, id_col: str, features: str = "features", dim_col: str = "dim",
    value_col: str = "value",
) -> DataFrame:
    """One row per id and array position; a null array gives no rows."""
    return df.select(id_col, F.posexplode(features).alias(dim_col, value_col))


def flatten(df: DataFrame, keep: Sequence[str], features: str, d: int, prefix: str = "x") -> DataFrame:
    """``keep`` columns plus ``x0 .. x{d-1}`` taken from the array column."""
    return df.select(*keep, *flat_columns(features, d, prefix))


def _unpivot_sums(df: DataFrame, by: Sequence[str], d: int, prefix: str, count: str) -> DataFrame:
    cells = F.array(
        *[
            F.struct(F.lit(j).alias("dim"), F.col(f"{prefix}{j}").alias("total"))
            for j in range(d)
        ]
    )
    return df.select(*by, F.inline(cells), F.col(count).alias("n"))


def sum_vectors(
    flat: DataFrame, d: int, by: Sequence[str] = (), prefix: str = "x"
) -> DataFrame:
    """Element-wise sums, grouped by ``by`` (or global): ``(*by, dim, total, n)``.

    The aggregate keeps one accumulator per dimension and group, with a
    map-side partial step, so a group holding most of the rows is summed in
    parallel before the shuffle. A global sum over no rows gives total 0, n 0.
    """
    sums = [F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in flat_names(d, prefix)]
    grouped = flat.groupBy(*by).agg(*sums, F.count(F.lit(1)).alias("_n"))
    return _unpivot_sums(grouped, by, d, prefix, "_n")


def mean_vectors(
    flat: DataFrame, d: int, by: Sequence[str], prefix: str = "x", mean_col: str = "mean"
) -> DataFrame:
    """Element-wise mean and row count per group: ``(*by, n, mean)``."""
    means = [F.avg(n).alias(n) for n in flat_names(d, prefix)]
    grouped = flat.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *means)
    return grouped.select(
        *by, "n", F.array(*[F.col(n) for n in flat_names(d, prefix)]).alias(mean_col)
    )


def check_dimensions(df: DataFrame, features: str = "features") -> DataFrame:
    """Rows per vector length: ``(n_values, rows)``; a null array has length null."""
    length = F.when(F.col(features).isNull(), F.lit(None)).otherwise(F.size(features))
    return df.groupBy(length.cast("int").alias("n_values")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def require_single_length(df: DataFrame, features: str = "features") -> int:
    """The one vector length in ``df``; raises naming the lengths otherwise."""
    lengths = sorted(
        (r["n_values"] for r in check_dimensions(df, features).collect()),
        key=lambda v: (v is None, v),
    )
    if len(lengths) != 1 or lengths[0] is None:
        raise ValueError(f"feature vectors must share one length, found lengths {lengths}")
    return int(lengths[0])

"""Column expressions over dense feature vectors stored as ``array<double>``.

Two representations are used:

* an array column, for storage and for table-wide element-wise operations;
* ``d`` flat double columns ``x0 .. x{d-1}``, for the hot loops of fits.
  Flat columns compile to plain arithmetic inside whole-stage codegen, with
  a fixed model (centers, weights) inlined as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flat_names(d: int, prefix: str = "x") -> list[str]:
    return [f"{prefix}{j}" for j in range(d)]


def flat_columns(features: str | Column, d: int, prefix: str = "x") -> list[Column]:
    """Element ``j`` of the array as column ``{prefix}{j}``, for j < d."""
    f = col_of(features)
    return [F.get(f, j).alias(f"{prefix}{j}") for j in range(d)]


def pack_columns(d: int, prefix: str = "x") -> Column:
    """The inverse of :func:`flat_columns`: flat columns back into one array."""
    return F.array(*[F.col(n) for n in flat_names(d, prefix)])


def is_finite(x: Column) -> Column:
    """True for a finite number; false for null, NaN and infinities.

    Spark orders NaN above +Infinity, so ``abs(x) < inf`` rejects both.
    """
    return F.coalesce(F.abs(x) < F.lit(INF), F.lit(False))


def finite_vector(features: str | Column, d: int) -> Column:
    """True when the array has exactly ``d`` non-null finite elements."""
    f = col_of(features)
    checks = [is_finite(F.get(f, j)) for j in range(d)]
    return F.coalesce(F.size(f) == d, F.lit(False)) & reduce(lambda a, b: a & b, checks)


def vector_problem(features: str | Column, d: int) -> Column:
    """First reason an array is not a clean ``d``-vector, or null when it is.

    Reasons in order: ``null_features``, ``wrong_length``, ``null_value``,
    ``non_finite``.
    """
    f = col_of(features)
    elems = [F.get(f, j) for j in range(d)]
    any_null = reduce(lambda a, b: a | b, [e.isNull() for e in elems])
    any_bad = reduce(lambda a, b: a | b, [~is_finite(e) for e in elems])
    return (
        F.when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != d, F.lit("wrong_length"))
        .when(any_null, F.lit("null_value"))
        .when(any_bad, F.lit("non_finite"))
    )


def _sum(terms: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def dot_flat(weights: Sequence[float], prefix: str = "x") -> Column:
    """``w . x`` over flat columns, summed in dimension order."""
    return _sum([F.col(f"{prefix}{j}") * F.lit(float(w)) for j, w in enumerate(weights)])


def sq_dist_flat(center: Sequence[float], prefix: str = "x") -> Column:
    """Squared Euclidean distance from flat columns to a constant center."""
    terms = []
    for j, c in enumerate(center):
        diff = F.col(f"{prefix}{j}") - F.lit(float(c))
        terms.append(diff * diff)
    return _sum(terms)


def sigmoid(margin: Column) -> Column:
    """``1 / (1 + exp(-m))``; tends to 0 or 1 instead of overflowing to NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def scale(features: str | Column, alpha: float) -> Column:
    """Each element times ``alpha``; nulls stay null, IEEE rules otherwise."""
    return F.transform(col_of(features), lambda x: x * F.lit(float(alpha)))


def divide(features: str | Column, alpha: float) -> Column:
    """Each element divided by a non-zero ``alpha``."""
    if alpha == 0:
        raise ValueError("divide needs a non-zero divisor")
    return F.transform(col_of(features), lambda x: x / F.lit(float(alpha)))


def add(left: str | Column, right: str | Column | Sequence[float]) -> Column:
    """Sum element by element; vectors of different lengths fail the job, naming both lengths."""
    a, b = col_of(left), _as_array(right)
    lengths = F.format_string("can't add vectors of lengths %d and %d", F.size(a), F.size(b))
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x + y)).when(
        a.isNotNull() & b.isNotNull(), F.raise_error(lengths).cast("array<double>"))


def subtract(left: str | Column, right: str | Column | Sequence[float]) -> Column:
    return F.zip_with(col_of(left), _as_array(right), lambda a, b: a - b)


def _as_array(v: str | Column | Sequence[float]) -> Column:
    if isinstance(v, (str, Column)):
        return col_of(v)
    return F.array(*[F.lit(float(x)) for x in v])


def sum_of_squares(features: str | Column) -> Column:
    """Sum of squared elements; null if the array or any element is null."""
    return F.aggregate(col_of(features), F.lit(0.0), lambda acc, x: acc + x * x)


def norm(features: str | Column) -> Column:
    """Euclidean length; NaN/Inf follow IEEE rules, an empty array gives 0."""
    return F.sqrt(sum_of_squares(features))


def distance(left: str | Column, right: str | Column | Sequence[float]) -> Column:
    diffs = subtract(left, right)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x))


def unit(features: str | Column) -> Column:
    """The vector divided by its length; null when the length is 0."""
    n = norm(features)
    return F.when(n == 0, F.lit(None)).otherwise(
        F.transform(col_of(features), lambda x: x / n)
    )

"""Equal-frequency discretization.

With ``n`` values in a dimension and ``B`` bins, ``step = floor(n / B)``;
cut ``i`` (0 .. B-2) is the value at 0-based ascending rank ``(i + 1) * step``.
Cuts are real values, never interpolated, and repeated cuts are kept.
``bin(x)`` is the number of cuts strictly below ``x``, so a value equal to a
cut falls in the lower bin and repeated cuts leave bins unused.

Fitting sorts only the values near a cut. Quantile sketches give two values
closely around every cut; counting the values between them tells exactly which
of these brackets holds which target rank, however rough the sketch. Only the
values inside such brackets, a few hundredths of all, are then taken out of their
rows and ranked. Repeated values become one weighted row first, and a value is a cut for every target
rank that it spans. The features stay columns until then, so no table of single values is ever written.

Applying cuts is a binary search per value on the JVM (Bucketizer), with
the cut tables shipped inside the plan: ``dims * (B - 1)`` numbers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecframe.storage import WorkDir

DEFAULT_BINS = 64


def _require_rows(totals: Mapping[int, int], bins: int) -> None:
    short = {dim: n for dim, n in totals.items() if n < bins}
    if short:
        raise ValueError(f"equal-frequency cuts need at least {bins} rows per dimension; got {short}")


# Rank error of the sketches behind the brackets, as a share of a dimension's values.
SKETCH_ERROR = 1e-4


def _brackets(flat: DataFrame, names: Sequence[str], choices: Sequence[int]) -> dict[int, list[float]]:
    """Ascending values closely around the cuts of each column: at most ``2 * (bins - 1)`` for each number of bins."""
    around = sorted({min(1.0, max(0.0, i / bins + side * SKETCH_ERROR)) for bins in choices for i in range(1, bins) for side in (-2, 2)})
    at = ", ".join(f"{share!r}D" for share in around)
    found = flat.agg(*(F.expr(f"percentile_approx(`{n}`, array({at}), {round(1 / SKETCH_ERROR)})").alias(n) for n in names)).first()
    return {j: sorted(set(found[n] or [])) for j, n in enumerate(names)}


def fit_cuts(flat: DataFrame, names: Sequence[str], work: WorkDir, bins: int = DEFAULT_BINS) -> DataFrame:
    """Exact cut points ``(dim, cut_index, cut)`` of the columns ``names``, which are dimensions 0, 1 and so on.

    Every row counts, repeats included; values must not be null. Raises when there are fewer than ``bins`` rows.
    The rows are read three times, so they should come from a written or cached table.
    """
    return fit_cuts_of_each(flat, names, work, [bins]).drop("bins")


def fit_cuts_of_each(flat: DataFrame, names: Sequence[str], work: WorkDir, choices: Sequence[int]) -> DataFrame:
    """The cut points of :func:`fit_cuts` for several numbers of bins, ``(bins, dim, cut_index, cut)``, from the same three passes."""
    flat = flat.select(*(F.col(n).cast("double").alias(n) for n in names))
    # A value's bracket is the number of bracket ends below it, which is what binning by these ends gives.
    placed = apply_bins(flat.withColumn("_value", F.array(*names)), _brackets(flat, names, choices), F.array(*names), "_bracket").select("_value", "_bracket")
    counts: dict[int, list[tuple[int, int]]] = {j: [] for j in range(len(names))}
    for r in placed.select(F.posexplode("_bracket").alias("dim", "bracket")).groupBy("dim", "bracket").count().collect():
        counts[r["dim"]].append((r["bracket"], r["count"]))
    totals = {dim: sum(n for _, n in found) for dim, found in counts.items()}
    _require_rows(totals, max(choices))

    wanted = []  # brackets that hold a target rank, with the number of smaller values
    for dim, found in counts.items():
        steps, before = [totals[dim] // bins for bins in choices], 0
        for bracket, n in sorted(found):
            if any(max(1, -(-before // step)) <= min(bins - 1, (before + n - 1) // step) for bins, step in zip(choices, steps)):
                wanted.append((dim, bracket, before, *steps))
            before += n
    near = work.spark.createDataFrame(wanted, ", ".join(["dim int, bracket int, before long", *(f"step{i} long" for i in range(len(choices)))]))
    of_dim = {dim: [b for d, b, *_ in wanted if d == dim] for dim in counts}
    inside = F.array_compact(F.array(*(
        F.expr(f"if(_bracket[{j}] in ({', '.join(map(str, found))}), named_struct('dim', {j}, 'bracket', _bracket[{j}], 'value', _value[{j}]), null)")
        for j, found in of_dim.items())))
    weighted = placed.select(F.inline(inside)).groupBy("dim", "bracket", "value").agg(F.count(F.lit(1)).alias("w")).join(F.broadcast(near), ["dim", "bracket"])
    upto = F.sum("w").over(Window.partitionBy("dim", "bracket").orderBy("value"))
    spans = weighted.withColumn("end", F.col("before") + upto).selectExpr("dim", "value", *(
        c for i, bins in enumerate(choices)
        for c in (f"greatest((end - w + step{i} - 1) div step{i}, 1) AS first{i}", f"least((end - 1) div step{i}, {bins - 1}) AS last{i}")))
    reached = spans.filter(" OR ".join(f"first{i} <= last{i}" for i in range(len(choices)))).collect()
    cuts = [(bins, r["dim"], at - 1, r["value"]) for r in reached for i, bins in enumerate(choices)
            for at in range(r[f"first{i}"], r[f"last{i}"] + 1)]
    return work.spark.createDataFrame(sorted(cuts, key=lambda c: c[:3]), "bins int, dim int, cut_index int, cut double")


def approx_fit_cuts(
    cells: DataFrame, bins: int = DEFAULT_BINS, eps: float = 0.001, dim_col: str = "dim",
    value_col: str = "value",
) -> DataFrame:
    """Cut points whose ranks are within ``eps * n`` of the exact targets.

    One mergeable quantile sketch per dimension (partial aggregation, no
    sort); the sketch's own error is ten times tighter than ``eps``. The
    query rank is offset by half a row so that an exact sketch returns the
    exact 0-based target.
    """
    totals = {
        int(r[dim_col]): int(r["_n"])
        for r in cells.groupBy(dim_col).agg(F.count(F.lit(1)).alias("_n")).collect()
    }
    if not totals:
        raise ValueError("cut points need at least one value")
    _require_rows(totals, bins)
    accuracy = max(1, int(round(10.0 / eps)))
    by_n: dict[int, list[int]] = {}
    for dim, n in totals.items():
        by_n.setdefault(n, []).append(dim)
    parts = []
    for n, dims in sorted(by_n.items()):
        step = n // bins
        ps = [((i + 1) * step + 0.5) / n for i in range(bins - 1)]
        agg = (
            cells.filter(F.col(dim_col).isin(dims))
            .groupBy(dim_col)
            .agg(F.percentile_approx(value_col, ps, accuracy).alias("_cuts"))
        )
        parts.append(agg)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.col(dim_col).cast("int").alias("dim"),
        F.posexplode("_cuts").alias("cut_index", "cut"),
    ).select("dim", F.col("cut_index").cast("int"), F.col("cut").cast("double"))


def collect_cuts(cuts: DataFrame) -> dict[int, list[float]]:
    """Cut table to ``{dim: [cut_0, ...]}``; at most ``dims * (B - 1)`` values."""
    out: dict[int, list[tuple[int, float]]] = {}
    for r in cuts.select("dim", "cut_index", "cut").collect():
        out.setdefault(int(r["dim"]), []).append((int(r["cut_index"]), float(r["cut"])))
    return {dim: [c for _, c in sorted(v)] for dim, v in sorted(out.items())}


def _numbers(values: Sequence[int]) -> Column:
    """An array literal, passed to Spark as one piece of text instead of value by value."""
    return F.expr(f"array({', '.join(map(str, values))})")


def _bucket_plan(cuts: Sequence[float]) -> tuple[list[float], list[int]]:
    """Bucketizer splits and the bin of each bucket for one dimension's cuts.

    Bucketizer buckets are ``[s_k, s_k+1)``; ``bin(x)`` counts cuts strictly
    below ``x``, i.e. buckets ``(u_k-1, u_k]`` over the distinct cuts ``u``.
    Moving each split to the next larger double turns one into the other
    exactly. Bucket ``k`` then maps to the number of cuts below ``u_k``; the
    extra bucket for NaN maps to the largest bin, as NaN sorts above all.
    """
    u, counts = np.unique(np.asarray(cuts, dtype="float64"), return_counts=True)
    splits = [-math.inf, *[float(np.nextafter(v, math.inf)) for v in u], math.inf]
    bins = [0, *[int(c) for c in np.cumsum(counts)], len(cuts)]
    return splits, bins


def apply_bins(
    df: DataFrame, cuts: Mapping[int, Sequence[float]], features: str | Column = "features",
    bins_col: str = "bins",
) -> DataFrame:
    """Replace ``features``, an array column or expression, by ``bins``: a row-local projection with no shuffle.

    Each value is placed by a binary search over its dimension's cuts (one
    Bucketizer pass over all dimensions), then mapped to its bin number.
    """
    dims = sorted(cuts)
    if dims != list(range(len(dims))):
        raise ValueError(f"cuts must cover dims 0..d-1, got {dims}")
    plans = [_bucket_plan(cuts[j]) for j in dims]
    x_cols = [f"_bin_x{j}" for j in dims]
    b_cols = [f"_bin_b{j}" for j in dims]
    staged = df.select("*", *[F.get(features, j).alias(c) for j, c in zip(dims, x_cols)])
    bucketed = Bucketizer(
        splitsArray=[p[0] for p in plans], inputCols=x_cols, outputCols=b_cols, handleInvalid="keep"
    ).transform(staged)
    bins = F.array(
        *[F.get(_numbers(plans[j][1]), F.col(b_cols[j]).cast("int")) for j in dims]
    ).cast("array<int>")
    return bucketed.withColumn(bins_col, bins).drop(*([features] if isinstance(features, str) else []), *x_cols, *b_cols)


def common_cuts(models: Sequence[Mapping[int, Sequence[float]]]) -> dict[int, list[float]]:
    """Every cut of several models once: their bins are the finest ones from which the bins of each model follow."""
    return {dim: np.unique(np.concatenate([np.asarray(m[dim], dtype="float64") for m in models])).tolist() for dim in models[0]}


def coarser_bin(fine: Mapping[int, Sequence[float]], cuts: Mapping[int, Sequence[float]], dim: int, fine_bin: Column) -> Column:
    """The bin by ``cuts`` of a value in dimension ``dim``, from its bin by the :func:`common_cuts` ``fine``."""
    below = np.searchsorted(np.sort(np.asarray(cuts[dim], dtype="float64")), fine[dim], side="right")
    return F.get(_numbers([0, *below.tolist()]), fine_bin)


def bin_occupancy(binned: DataFrame, dims: int, bins: int = DEFAULT_BINS,
                  bins_col: str = "bins") -> DataFrame:
    """Rows per ``(dim, bin)`` over all ``dims x bins`` pairs, zeros included."""
    spark = binned.sparkSession
    counts = (
        binned.select(F.posexplode(bins_col).alias("dim", "bin"))
        .groupBy("dim", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.range(dims * bins).select(
        (F.col("id") / bins).cast("int").alias("dim"), F.pmod("id", F.lit(bins)).cast("int").alias("bin")
    )
    full = grid.join(counts, ["dim", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    per_dim = Window.partitionBy("dim")
    return full.withColumn("share", F.try_divide(F.col("n"), F.sum("n").over(per_dim))).select(
        "dim", "bin", "n", "share"
    )

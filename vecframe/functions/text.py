"""Expressions for the comma-separated text forms of feature vectors.

Input lines: fields separated by a comma and optional white space, trailing
commas ignored. A labeled line holds a label and ``d`` numbers; a point line
holds a free-text name and ``d`` numbers.

Clustering output lines: ``(cluster,([v0,v1,...],1))`` with no spaces.

Valid lines take a fast path: one whole-line regular expression plus a cast
of the split fields, all inside generated code. The field-by-field rejection
reason is only evaluated for lines that fail that check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.functions.vectors import is_finite

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# The same, plus the special values NaN and Infinity.
NUMBER = rf"(?:{DECIMAL}|[+-]?NaN|[+-]?Infinity)"
# One clustering output line; group 1 is the cluster, group 2 the numbers.
CLUSTER_LINE = rf"^\(([+-]?[0-9]+),\(\[({NUMBER}(?:,{NUMBER})*)\],1\)\)\z"

WS = r"\s"


def _fields(line: Column) -> Column:
    """Drop trailing commas, split on commas and trim each field."""
    body = F.regexp_replace(line, ",+$", "")
    return F.transform(
        F.split(body, ",", -1), lambda f: F.regexp_replace(f, rf"^{WS}+|{WS}+$", "")
    )


def _reason(line: Column, numeric: Column, d: int) -> Column:
    """First rejection reason for the numeric fields of one line."""
    bad = F.exists(numeric, lambda f: ~f.rlike(f"^{NUMBER}$"))
    values = F.transform(numeric, lambda f: f.try_cast("double"))
    non_finite = F.exists(values, lambda v: ~is_finite(v))
    return (
        F.when(line.rlike(rf"^{WS}*$"), F.lit("blank"))
        .when(bad, F.lit("bad_number"))
        .when(F.size(numeric) != d, F.lit("wrong_length"))
        .when(non_finite, F.lit("non_finite"))
    )


def _staged(lines: DataFrame, keep: Sequence[str], values: Column, shape: str, d: int, tag: Column | None,
            numeric: Column, label: bool) -> DataFrame:
    """Parse in three projections so the split values and the verdict are computed once."""
    extra = [tag.alias("_tag")] if tag is not None else []
    first = lines.select(*keep, "line", values.alias("_vals"),
                         F.coalesce(F.col("line").rlike(shape), F.lit(False)).alias("_shape"), *extra)
    n_vals = d + 1 if label else d
    # Each check names the values once: filters on the result are pushed
    # below these projections, inlining every use.
    vals = F.col("_vals")
    ok = F.col("_shape") & F.coalesce(
        (F.size(vals) == n_vals) & F.forall(vals, lambda v: is_finite(v)), F.lit(False)
    )
    lab = F.get("_vals", 0).try_cast("int")
    if label:
        ok = ok & lab.isNotNull()
    second = first.select(*keep, "line", "_vals", *(["_tag"] if tag is not None else []), ok.alias("_ok"))
    slow = F.coalesce(_reason(F.col("line"), numeric, n_vals), F.lit("bad_number"))
    outputs = []
    if label:
        outputs.append(F.when(F.col("_ok"), lab).alias("label"))
        outputs.append(F.when(F.col("_ok"), F.slice("_vals", 2, d)).alias("features"))
    else:
        outputs.append(F.when(F.col("_ok"), F.col("_tag")).alias("tag"))
        outputs.append(F.when(F.col("_ok"), F.col("_vals")).alias("features"))
    outputs.append(F.when(F.col("_ok"), F.lit(None).cast("string")).otherwise(slow).alias("reason"))
    return second.select(*keep, *outputs)


def parse_labeled_lines(lines: DataFrame, d: int, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``label``, ``features`` and ``reason`` (null exactly when valid).

    Valid: every field a decimal number, ``d`` finite features after the
    label, and the label (field 0 truncated toward zero) a 32-bit integer.
    """
    line = F.col("line")
    # Atomic groups: a field, once matched, is never re-split on failure.
    # One line break may follow the trailing commas.
    shape = rf"^(?>{WS}*{DECIMAL}{WS}*)(?:,(?>{WS}*{DECIMAL}{WS}*)){{{d}}},*(?:\r\n|[\r\n])?\z"
    # Lines of this shape need no trimming: a cast ignores white space, and only trailing commas follow the first d + 1 fields.
    values = F.slice(F.split(line, ",", -1), 1, d + 1).try_cast("array<double>")
    return _staged(lines, keep, values, shape, d, None, _fields(line), label=True)


def parse_point_lines(lines: DataFrame, d: int, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``tag``, ``features`` and ``reason`` (null exactly when valid).

    Field 0 is a name that is never parsed; it is returned trimmed of
    surrounding white space. Valid: ``d`` finite decimal numbers follow it.
    """
    line = F.col("line")
    shape = rf"^[^,]*(?:,(?>{WS}*{DECIMAL}{WS}*)){{{d}}},*$"
    body = F.regexp_replace(line, ",+$", "")
    tag = F.regexp_replace(F.regexp_extract(line, r"^([^,]*)", 1), rf"^{WS}+|{WS}+$", "")
    rest = F.regexp_replace(F.regexp_replace(body, r"^[^,]*,", ""), rf"^{WS}+|{WS}+$", "")
    values = F.split(rest, rf"{WS}*,{WS}*", -1).try_cast("array<double>")
    fields = _fields(line)
    numeric = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    return _staged(lines, keep, values, shape, d, tag, numeric, label=False)


def parse_cluster_line(line: str | Column) -> Column:
    """Struct ``(cluster int, features array<double>)``; null for a broken line.

    The line is matched against the exact output grammar and its numbers are
    cast, never evaluated.
    """
    line = F.col(line) if isinstance(line, str) else line
    good = F.coalesce(line.rlike(CLUSTER_LINE), F.lit(False))
    cluster = F.regexp_extract(line, CLUSTER_LINE, 1).try_cast("int")
    numbers = F.split(F.regexp_extract(line, CLUSTER_LINE, 2), ",", -1).try_cast(
        "array<double>"
    )
    ok = good & cluster.isNotNull()
    return F.when(ok, F.struct(cluster.alias("cluster"), numbers.alias("features")))


def format_cluster_line(cluster: str | Column, features: str | Column) -> Column:
    """``(cluster,([v0,...],1))``; each number in a form that reads back exactly."""
    c = F.col(cluster) if isinstance(cluster, str) else cluster
    f = F.col(features) if isinstance(features, str) else features
    return F.concat(
        F.lit("("), c.cast("string"), F.lit(",(["),
        F.array_join(f.cast("array<string>"), ","), F.lit("],1))"),
    )

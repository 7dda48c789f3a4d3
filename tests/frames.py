"""Helpers to compare a Spark result with an expected table, row order ignored.

Rows are sorted on a coarse rounding of their values, then compared value by
value: floats within a relative 1e-9 (sums over partitions may differ in the
last bits), everything else exactly.
"""

from __future__ import annotations

import math

import pandas as pd


def _plain(v):
    if v is None:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _coarse(v):
    if isinstance(v, float) and math.isfinite(v):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return a == b or math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _close(float(a), b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records) -> list[tuple]:
    rows = [tuple(_plain(x) for x in rec) for rec in records]
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def assert_same_rows(actual, expected) -> None:
    """Compare two sequences of row tuples (Spark ``Row`` objects are tuples)."""
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

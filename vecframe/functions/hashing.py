"""Reproducible per-row hashes for sampling that ignores partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sample keeps a row when its 32-bit hash falls below fraction * 2^32.
HASH_RANGE = 2**32


def seeded_hash(key: str | Column, seed: int = 42) -> Column:
    """Unsigned 32-bit hash: the first 8 hex digits of md5('<seed>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def in_sample(key: str | Column, fraction: float, seed: int = 42) -> Column:
    """Bernoulli membership test; a larger fraction always gives a superset."""
    return seeded_hash(key, seed) < F.lit(float(fraction) * HASH_RANGE)

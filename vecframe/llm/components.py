"""Connected components of links, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.storage import WorkDir


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` items linked pairwise by ``a`` and ``b``, the smallest item that each can reach."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = np.minimum(after, after[after])
        if (after == root).all():
            break
        root = after
    return root


def _stars(edges: DataFrame) -> DataFrame:
    """One round: lead every node, then every smaller neighbour, to the smallest one around it."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(least).distinct()


def connected(edges: DataFrame, work: WorkDir) -> DataFrame:
    """``id`` and ``component``, the smallest id of its component, of every linked id but those smallest ones.

    ``edges`` has two columns of ids. Rounds go on until every node hangs on its
    component's smallest id; their number grows with the logarithm of the longest chain.
    Each round is written to the shared folder, so a lost executor repeats one round only.
    """
    a, b = edges.columns
    now = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    now, before = work.materialize(now, "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return now.toDF("id", "component")
        now, before = work.materialize(_stars(now), "links"), state

"""Near-duplicate vectors by an exact range join in the metric space of angles.

Pivots divide the vectors of a group into cells: each vector is at home with its nearest pivot.
Two vectors at most ``r`` apart whose homes differ still meet: by the triangle inequality, a vector
within ``r`` of a cell's member is at most ``2 r`` further from that cell's pivot than
from its own, and such vectors visit the cell. Every cell is then joined on its own, in tiles of
bounded size, and each vector's links are counted in its home cell alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.components import connected, local_roots
from vecframe.storage import WorkDir, broadcast_if_small

# Vectors on either side of a tile, and those of one side that are compared at once. A vector is sent once for
# each tile of the other side, so large tiles keep the shuffle small.
TILE, BLOCK = 8192, 256
# Pivots in all, sent to every task (a few megabytes); groups beyond stay whole, and tiles divide them.
PIVOTS = 4096
# Every group has two pivots, and one more for each so many vectors, up to the most of one group.
CELL, GROUP_PIVOTS = 4096, 16


def _unit(v) -> np.ndarray | None:
    """The vector at length 1; null if it is null or zero or holds a null or non-finite value."""
    if v is None:
        return None
    v = np.array([np.nan if x is None else x for x in v], dtype=np.float64)
    top = np.abs(v).max(initial=0)
    if not (0 < top < np.inf):
        return None
    v = v / top
    return v / math.sqrt(float(v @ v))


def _unit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        units = [_unit(v) for v in b["vector"]]
        out = pd.DataFrame({"id": b["id"], "label": b["label"].astype(str), "unit": [u if u is None else u.tobytes() for u in units]})
        out = out[[u is not None for u in units]]
        # Vectors of different lengths have no cosine.
        yield out.assign(label=out["label"] + "/" + out["unit"].map(len).astype(str))


def _pivots(units: DataFrame) -> dict[str, np.ndarray]:
    """Some vectors of each of the largest groups, chosen by a hash of their ids."""
    sizes = units.groupBy("label").count().orderBy(F.desc("count"), "label")
    chosen = {r["label"]: min(GROUP_PIVOTS, 2 + r["count"] // CELL) for r in sizes.limit(PIVOTS // GROUP_PIVOTS).collect()}
    if not chosen:
        return {}
    wanted = units.sparkSession.createDataFrame(list(chosen.items()), "label string, k int")
    found = units.join(F.broadcast(wanted), "label").groupBy("label").agg(
        *(F.min_by("unit", F.xxhash64("id", F.lit(i))).alias(f"p{i}") for i in range(GROUP_PIVOTS)))
    return {r["label"]: np.unique(np.stack([np.frombuffer(u) for u in r[1 : 1 + chosen[r["label"]]]]), axis=0)
            for r in found.collect()}


def _deal(pivots: dict[str, np.ndarray], reach: float):
    """Send each vector to its home cell and to those that hold possible partners."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for label, rows in b.groupby("label"):
                at = pivots.get(label)
                if at is None:
                    yield rows.assign(cell=0, home=True)
                    continue
                angle = np.arccos(np.clip(np.stack([np.frombuffer(u) for u in rows["unit"]]) @ at.T, -1, 1))
                row, cell = np.nonzero(angle <= angle.min(1, keepdims=True) + 2 * reach + 1e-7)
                yield rows.iloc[row].assign(cell=cell, home=angle.argmin(1)[row] == cell)

    return run


def _match(least: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Count the links of the tile's queries; lead all that are linked to one of them."""
        rows = rows.sort_values("id", kind="stable")
        units = np.stack([np.frombuffer(u) for u in rows["unit"]])
        ids, asks = rows["id"].to_numpy(), rows["asks"].to_numpy()
        q, c = np.flatnonzero(asks), np.flatnonzero(~asks)
        # A vector that asks and also answers has two rows; they are one node.
        names, node = np.unique(ids, return_inverse=True)
        every, answers = np.arange(len(names)), units[c].T
        root, links = every, np.zeros(len(names), np.int64)
        for at in range(0, len(q), BLOCK):
            asking = q[at : at + BLOCK]
            near = units[asking] @ answers >= least
            near &= ids[asking][:, None] != ids[c][None, :]
            links[node[asking]] = near.sum(1)
            a, b = np.nonzero(near)
            if len(a):
                # What the blocks before have joined stays joined.
                root = local_roots(len(names), np.append(node[asking][a], every), np.append(node[c][b], root))
        root = names[root]
        out = pd.DataFrame({"id": names, "links": links, "root": root})
        return out[(links > 0) | (names != root)]

    return run


def near_vectors(vectors: DataFrame, least: float, work: WorkDir) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for each id of ``vectors(id, label, vector)``.

    Vectors link when their labels are equal and their cosine, in double precision, is at least
    ``least``. Null labels and vectors that are null, zero or not finite link with nothing. Of rows that
    share an id, the one with the smallest label and vector counts; rows without an id are left out.
    """
    if not 0 < least <= 1:
        raise ValueError("the least cosine must be above 0 and at most 1")
    every = vectors.filter("id is not null").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    every = work.materialize(every, "vectors")
    units = work.materialize(every.filter("label is not null").mapInPandas(_unit_rows, "id long, label string, unit binary"), "units")
    dealt = work.materialize(units.mapInPandas(_deal(_pivots(units), math.acos(least)),
                                               "id long, label string, unit binary, cell int, home boolean"), "cells")
    sizes = dealt.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / TILE).cast("int").alias("asking"), F.ceil(F.count("*") / TILE).cast("int").alias("answering"))
    sized = dealt.join(broadcast_if_small(sizes), ["label", "cell"]).filter("asking > 0")
    slices = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every_slice = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["label", "cell", "id", "unit"]
    queries = sized.filter("home").select(*columns, F.lit(True).alias("asks"), slices("asking").alias("i"), every_slice("answering").alias("j"))
    answers = sized.select(*columns, F.lit(False).alias("asks"), every_slice("asking").alias("i"), slices("answering").alias("j"))
    found = queries.unionByName(answers).groupBy("label", "cell", "i", "j").applyInPandas(_match(least), "id long, links long, root long")
    found = work.materialize(found, "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected(found.select("id", "root"), work)
    component = F.coalesce("component", "id")
    return every.select("id").join(links, "id", "left").join(groups, "id", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))

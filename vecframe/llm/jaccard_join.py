"""Near-duplicate texts by a chosen-path join on five-word shingles.

Two texts are near when the Jaccard similarity of their shingle sets is at least 0.8. To find them,
each set is sent down a tree of random paths: at a node it follows those of its sampled
tokens that a random function of node and token selects, so similar sets share a path with high
probability and others part quickly. Nodes with few sets are compared by brute force, larger ones are
split further, and independent runs repeat this until the chance to miss a pair is below one in
100,000. Sketches decide which sets belong to one family; within families, whole shingle sets
decide which texts are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.chars import mix, shingles, word_hashes
from vecframe.llm.components import connected, local_roots
from vecframe.llm.rows import add_columns
from vecframe.storage import WorkDir, broadcast_if_small

SIMILARITY = 0.8
SHINGLE_WORDS = 5
# Sampled tokens of a set, and bits of its sketch.
TOKENS, SKETCH = 64, 256
# Each node passes a set on to 2 / SIMILARITY children on average. A pair at the threshold then meets in
# a run with a probability of at least 0.8 down to the third level, and misses all runs with 2e-6.
RUNS, LEVELS, CHILDREN = 8, 3, 2 / SIMILARITY
# Sets whose sketches are compared by brute force in one piece; a last-level node beyond is compared in tiles.
BUCKET = 4096
# Texts of a family whose whole sets are compared in one piece; a larger family is compared in tiles.
FAMILY = 512
# A pair at the threshold agrees in 90% of the sketch's bits; 79.7% is five and a half standard deviations less.
SKETCH_AGREES = int(0.797 * SKETCH)
_SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Min-hash tokens and one-bit min-hash sketch of a set of shingles."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for part in range(0, len(found), 4096):
        rows = found[part : part + 4096]
        for k in range(0, SKETCH, 32):
            least[k : k + 32] = np.minimum(least[k : k + 32], (_SEEDS[k : k + 32, None] * rows).min(axis=1))
    mixed = mix(least)
    return (mixed[:TOKENS] >> np.uint64(32)).astype(np.uint32), np.packbits((mixed & np.uint64(1)).astype(bool))


def _keys(found: np.ndarray) -> tuple[int, int]:
    """Two numbers that equal sets share."""
    return int(found.sum().astype(np.int64)), int(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum().astype(np.int64))


def _describe(texts: list[str | None]) -> list:
    """Keys, tokens and sketch of each text; all null without a word."""
    rows = []
    for text in texts:
        found = shingles(word_hashes(text), SHINGLE_WORDS)
        rows.append((*_keys(found), *(x.tobytes() for x in sketch(found))) if len(found) else (None,) * 4)
    return list(zip(*rows))


def _children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes that each set goes on to from ``node``."""
    most = np.uint64(int(CHILDREN / TOKENS * 2**64))
    place = mix(np.arange(TOKENS, dtype=np.uint64) + np.uint64(99))
    for b in batches:
        if not len(b):
            continue
        tokens = np.frombuffer(b"".join(b["tokens"]), dtype=np.uint32).reshape(-1, TOKENS).astype(np.uint64)
        node = b["node"].to_numpy().astype(np.uint64)
        paths = mix(mix(tokens + place) ^ node[:, None])
        row, at = np.nonzero(mix(paths + np.uint64(1)) < most)
        yield pd.DataFrame({"doc_id": b["doc_id"].to_numpy()[row], "node": paths[row, at].astype(np.int64)})


def _by_group(keys: list[str], compare: Callable[[pd.DataFrame], pd.DataFrame | None]):
    """Apply ``compare`` to each run of rows with equal keys; groups are in order and of bounded size."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            if not len(b):
                continue
            starts = np.flatnonzero(np.append(True, (b[keys].to_numpy()[1:] != b[keys].to_numpy()[:-1]).any(axis=1)))
            found = [x for i, j in zip(starts[:-1], starts[1:]) if j - i > 1 and (x := compare(b.iloc[i:j])) is not None]
            if found:
                yield pd.concat(found, ignore_index=True)
            rest = b.iloc[starts[-1] :]
        if rest is not None and len(rest) > 1 and (x := compare(rest)) is not None:
            yield x

    return run


def _similar_sketches(rows: pd.DataFrame) -> pd.DataFrame | None:
    """Lead each set to one whose sketch agrees, directly or over others: a forest, not all pairs."""
    bits = np.frombuffer(b"".join(rows["bits"]), dtype=np.uint64).reshape(len(rows), -1)
    ids, left = rows["doc_id"].to_numpy(), np.arange(len(rows))
    found = []
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            own, reached = reached[0], reached[1:]
            near = SKETCH - np.bitwise_count(bits[left] ^ bits[own]).sum(1, dtype=np.int64) >= SKETCH_AGREES
            if near.any():
                found.append(pd.DataFrame({"doc_id": ids[left[near]], "other": ids[own]}))
                reached, left = np.concatenate([reached, left[near]]), left[~near]
    return pd.concat(found) if found else None


def _similar_sets(rows: pd.DataFrame) -> pd.DataFrame | None:
    """Count each text's links by exact similarity, weighing a set with the number of its texts."""
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["found"]]
    size = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), size), times[column] > 1
    row, column = row[shared], column[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(256, (1 << 22) // len(sets))
    at = np.cumsum(np.append(0, np.diff(column) != 0)) if len(column) else column
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, width):
        i, j = np.searchsorted(at, [first, first + width])
        held = np.zeros((len(sets), min(width, int(at[-1]) + 1 - first)), np.float32)
        held[row[i:j], at[i:j] - first] = 1
        both += held @ held.T
    # Compared as whole numbers: shared / (all) >= 4 / 5.
    near = 5 * both.astype(np.int64) >= 4 * (size[:, None] + size[None, :] - both.astype(np.int64))
    ids, first, second = rows["doc_id"].to_numpy(), rows["first"].to_numpy(), rows["second"].to_numpy()
    near &= (ids[:, None] != ids[None, :])
    # A tile of two slices counts pairs between them only; pairs within a slice belong to the slice's own tile.
    if rows["i"].iloc[0] != rows["j"].iloc[0]:
        near &= first[:, None] & second[None, :] | second[:, None] & first[None, :]
    links = near @ rows["copies"].to_numpy()
    root = ids[local_roots(len(ids), *np.nonzero(near))]
    out = pd.DataFrame({"doc_id": ids, "links": links, "other": root})
    return out[links > 0]


def _tiles(rows: DataFrame, keys: list[str], size: str, most: int) -> DataFrame:
    """Deal groups of ``size`` rows into tiles (i, j), i <= j, of two slices of about ``most`` / 2 rows.

    A group of at most ``most`` rows is one tile. Each pair of a larger group's rows shares a tile.
    """
    parts = F.when(F.col(size) <= most, 1).otherwise(F.ceil(F.col(size) / (most // 2))).cast("int")
    own = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.col("_parts")).cast("int")
    return (
        rows.withColumn("_parts", parts).withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumns({"i": F.least("_own", "_other"), "j": F.greatest("_own", "_other")})
        .withColumns({"first": F.col("_own") == F.col("i"), "second": F.col("_own") == F.col("j")})
        .drop("_parts", "_own", "_other")
        # A fixed number of partitions: the work grows faster than the bytes by which they would be merged.
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "i", "j").sortWithinPartitions(*keys, "i", "j", "doc_id")
    )


def _families(sets: DataFrame, work: WorkDir) -> DataFrame:
    """Links between sets whose sketches agree, from all runs and levels of the tree."""
    roots = F.explode(F.array(*(F.lit(r) for r in range(1, RUNS + 1))))
    at, links = sets.select("doc_id", "tokens", roots.alias("node")), None
    for level in range(1, LEVELS + 1):
        reached = work.materialize(at.mapInPandas(_children, "doc_id long, node long"), "paths")
        sizes = reached.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        met = work.materialize(reached.join(sizes, "node"), "met")
        large = met.filter(F.col("size") > BUCKET)
        last = level == LEVELS or large.isEmpty()
        rows = (met if last else met.filter(F.col("size") <= BUCKET)).join(sets.select("doc_id", "bits"), "doc_id")
        found = _tiles(rows, ["node"], "size", BUCKET).select("node", "i", "j", "doc_id", "bits").mapInPandas(
            _by_group(["node", "i", "j"], _similar_sketches), "doc_id long, other long")
        links = found if links is None else links.union(found)
        if last:
            return links
        at = large.select("doc_id", "node").join(sets.select("doc_id", "tokens"), "doc_id")


def near_texts(docs: DataFrame, work: WorkDir) -> DataFrame:
    """``doc_id``, ``group_id``, ``n_links`` and ``kept`` for every row of ``docs``.

    ``n_links`` counts the other documents with a similarity of at least 0.8, ``group_id`` is the smallest
    doc_id reachable over such links and ``kept`` marks the document of that id. Texts
    without a word, null ones included, link with nothing. Texts of fewer than five words have one shingle.
    Rows with the same id and text count as one document; the same id on different texts means documents of their own. A
    row without an id is in no count, gets the group of its text and is neither kept nor not.
    """
    described = work.materialize(add_columns(docs.select("doc_id", "text"), {"k1": "long", "k2": "long", "tokens": "binary", "bits": "binary"}, _describe), "sets")
    usable = described.filter("doc_id is not null and k1 is not null")
    copies = usable.groupBy("k1", "k2").agg(F.min("doc_id").alias("least"), F.count_distinct("doc_id").alias("copies"))
    # Each distinct set has a number of its own; below, ``doc_id`` is that number.
    copies = work.materialize(copies.withColumn("doc_id", F.monotonically_increasing_id()), "copies")
    first = copies.select(F.col("least"), "k1", "k2", F.col("doc_id").alias("number"))
    sets = usable.withColumnRenamed("doc_id", "least").join(first, ["least", "k1", "k2"]).select(F.col("number").alias("doc_id"), "tokens", "bits")
    sets = work.materialize(sets.dropDuplicates(["doc_id"]), "distinct")
    families = connected(_families(sets, work), work)
    families = families.union(families.select("component", "component").distinct())
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    members = work.materialize(families.join(sizes, "component").join(copies.withColumnRenamed("doc_id", "id"), "id"), "members")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [shingles(word_hashes(t), SHINGLE_WORDS) for t in b.pop("text")]
            # An id may stand on other texts too.
            own = [_keys(f) == key for f, key in zip(found, zip(b.pop("k1"), b.pop("k2")))]
            yield b.assign(found=[f.tobytes() for f in found])[own]

    texts = docs.select(F.col("doc_id").alias("least"), "text").join(broadcast_if_small(members), "least")
    whole = texts.selectExpr("id as doc_id", "component", "size", "copies", "k1", "k2", "text").mapInPandas(
        read, "doc_id long, component long, size long, copies long, found binary").dropDuplicates(["doc_id"])
    tiles = _tiles(whole, ["component"], "size", FAMILY)
    exact = work.materialize(tiles.mapInPandas(_by_group(["component", "i", "j"], _similar_sets), "doc_id long, links long, other long"), "exact")
    links = exact.groupBy("doc_id").agg(F.sum("links").alias("links"))
    groups = connected(exact.select("doc_id", "other"), work).toDF("doc_id", "component")
    grouped = copies.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    named = grouped.groupBy("component").agg(F.min("least").alias("group_id"))
    of_set = grouped.join(links, "doc_id", "left").join(named, "component").select(
        "k1", "k2", "group_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    group = F.coalesce("group_id", "doc_id")
    return described.select("doc_id", "k1", "k2").join(of_set, ["k1", "k2"], "left").select(
        "doc_id", group.alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), (group == F.col("doc_id")).alias("kept"))

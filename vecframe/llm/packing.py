"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed from long to short, each into the open sequence that it fills best. Where none has
room, the permitted length with the least cost for each unit that can still be filled is
opened. At the end every sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces that one task packs together; each share leaves a few sequences partly filled.
SHARE = 4000


def cost(capacity: int, longest: int) -> float:
    """Training cost of a sequence: linear layers, attention that grows with the square, and a fixed part."""
    return capacity + capacity**2 / (8 * longest) + longest / 256


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number of each piece, and final capacity of each sequence.

    ``lengths`` descend and are at most the largest capacity; pieces of length 0 take no room.
    """
    sizes = sorted(capacities)
    longest = sizes[-1]
    # What remains from each place on, to see how far a new sequence can still be filled.
    remaining = np.append(np.cumsum(lengths[::-1])[::-1], 0)
    by_size = -lengths
    rooms: list[int] = []  # distinct free spaces, in order
    having: dict[int, list[int]] = {}  # sequences by free space
    used: list[int] = []
    own = np.empty(len(lengths), np.int64)
    for i, size in enumerate(lengths.tolist()):
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            number = having[room].pop()
            if not having[room]:
                del having[room], rooms[at]
        else:
            def price(c: int) -> float:
                smaller = remaining[max(i + 1, int(np.searchsorted(by_size, size - c)))]
                return cost(c, longest) / max(1, min(c, size + int(smaller)))

            room = min((c for c in sizes if c >= size), key=price)
            number = len(used)
            used.append(0)
        own[i] = number
        used[number] += size
        room -= size
        if room not in having:
            having[room] = []
            insort(rooms, room)
        having[room].append(number)
    return own, np.array(sizes)[np.searchsorted(sizes, used)]


def pack(items: DataFrame, capacities: tuple[int, ...]) -> DataFrame:
    """Pieces of ``items(doc_id, length)`` with their sequences.

    Returns ``doc_id``, ``part``, ``start``, ``length``, ``sequence_id`` and ``capacity``. An item longer
    than the largest capacity is cut into parts of that size and a rest. Items of length 0 or null are one
    empty part. Repeated rows are packed as often as they come. ``items`` should be a written table, as it is read twice.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError("capacities must be positive")
    longest = max(capacities)
    length = F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0))
    parts = F.greatest(F.ceil(length / longest).cast("long"), F.lit(1))
    pieces = items.select("doc_id", length.alias("total"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")).select(
        "doc_id", "part", (F.col("part") * longest).alias("start"), F.least(F.lit(longest), F.col("total") - F.col("part") * longest).alias("length"))
    shares = max(1, -(-items.select(F.sum(parts)).first()[0] // SHARE)) if not items.isEmpty() else 1

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("part", "ascending")])
        own, capacity = best_fit(rows["length"].to_numpy(), capacities)
        number = pa.array(rows["share"].to_numpy() * (1 << 32) + own)
        return rows.drop_columns("share").append_column("sequence_id", number).append_column("capacity", pa.array(capacity[own]))

    # The row number spreads rows that share an id.
    share = F.pmod(F.xxhash64("doc_id", "part", F.monotonically_increasing_id()), F.lit(shares))
    return pieces.withColumn("share", share).groupBy("share").applyInArrow(
        run, "doc_id long, part long, start long, length long, sequence_id long, capacity long")

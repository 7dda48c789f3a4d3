"""Exact ranks against a brute-force sort, whatever the partitioning."""

import random

import pytest

from vecframe.operators.ranking import exact_ranks


def _brute(rows, weighted):
    out = {}
    by_group = {}
    for g, v, i, w in rows:
        by_group.setdefault(g, []).append((v, i, w))
    for g, items in by_group.items():
        acc = 0
        for v, i, w in sorted(items):
            out[(g, i)] = acc
            acc += w if weighted else 1
    return out


@pytest.mark.parametrize("partitions", [1, 3, 8])
@pytest.mark.parametrize("weighted", [False, True])
def test_ranks_match_a_full_sort(spark, work, partitions, weighted):
    rnd = random.Random(partitions)
    rows = []
    for i in range(700):
        g = rnd.choice([0, 1, 2])
        v = float(rnd.choice([1, 2, 2, 3, 7])) if g == 0 else rnd.random()  # group 0 has many ties
        rows.append((g, v, i, rnd.randint(1, 4)))
    df = spark.createDataFrame(rows, "g int, v double, id long, w long").repartition(5)
    ranked = exact_ranks(df, ["v", "id"], work, partition_by=["g"], weight="w" if weighted else None,
                         partitions=partitions)
    got = {(r["g"], r["id"]): r["rank"] for r in ranked.collect()}
    assert got == _brute(rows, weighted)


def test_global_positions_are_dense(spark, work):
    ids = list(range(0, 3000, 7))
    random.Random(1).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    ranked = exact_ranks(df, ["id"], work, rank_col="pos", partitions=6).collect()
    assert sorted((r["id"], r["pos"]) for r in ranked) == [(v, p) for p, v in enumerate(sorted(ids))]

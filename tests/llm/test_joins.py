"""Joins of near-duplicate texts and vectors, against all pairs compared one by one."""

import itertools
import random
import re

import numpy as np
import pytest

from vecframe.llm import jaccard_join, metric_join
from vecframe.llm.components import connected


def grouped(ids, pairs):
    """Number of links and smallest reachable id of each id."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    links = dict.fromkeys(ids, 0)
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: (links[i], top(i)) for i in ids}


def near_by_hand(texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\W_]+", (t or "").lower())
        n = min(5, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    return [(a, b) for a, b in itertools.combinations(sets, 2)
            if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: edited versions, exact copies, a passage that many share, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    out, shared = {}, rng.choices(words, k=60)
    for family in range(12):
        base = rng.choices(words, k=rng.randint(40, 200))
        for _ in range(rng.randint(1, 25)):
            own = list(base)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(words)
            out[len(out) * 3 + 1] = " ".join(own)
    for _ in range(80):
        out[len(out) * 3 + 1] = " ".join(shared + rng.choices(words, k=30))
    more = ["", None, "...", "One two.", "one TWO", "one two three", " ".join(words * 3), " ".join(words * 3) + " end", "你好"]
    for t in more:
        out[len(out) * 3 + 1] = t
    return out


@pytest.mark.parametrize("bucket", [512, 8])
def test_near_texts_match_all_pairs(spark, work, texts, monkeypatch, bucket):
    monkeypatch.setattr(jaccard_join, "BUCKET", bucket)  # small buckets: deeper paths and tiles
    monkeypatch.setattr(jaccard_join, "FAMILY", bucket)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], "doc_id long, text string, k1 string")
    got = {r["doc_id"]: (r["n_links"], r["group_id"]) for r in jaccard_join.near_texts(docs, work).collect()}
    assert got == grouped(list(texts), near_by_hand(texts))


def test_near_texts_of_odd_tables(spark, work):
    schema = "doc_id long, text string"
    assert jaccard_join.near_texts(spark.createDataFrame([], schema), work).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, None)]
    got = jaccard_join.near_texts(spark.createDataFrame(rows, schema), work)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, None), (2, 1, 1, False), (3, 3, 0, True)], key=str)


@pytest.mark.parametrize("cell,tile,block", [(4096, 1024, 7), (40, 16, 256)])
def test_near_vectors_match_all_pairs(spark, work, monkeypatch, cell, tile, block):
    monkeypatch.setattr(metric_join, "CELL", cell)
    monkeypatch.setattr(metric_join, "TILE", tile)
    monkeypatch.setattr(metric_join, "BLOCK", block)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 8))
    rows = [(i, int(i % 3 == 0), [float(x) for x in centers[rng.integers(12)] + 0.25 * rng.normal(size=8)]) for i in range(400)]
    rows += [(1000 + i, label, v) for i, (label, v) in enumerate(
        [(0, None), (0, [0.0] * 8), (0, [float("nan")] * 8), (0, [None] + [1.0] * 7), (0, []), (None, rows[1][2]), (0, rows[1][2]),
         (0, [2 * x for x in rows[1][2]]), (0, rows[1][2][:4]), (0, [float("inf")] + [1.0] * 7)])]
    got = metric_join.near_vectors(spark.createDataFrame(rows, "id long, label int, vector array<double>"), 0.93, work).collect()

    def unit(v):
        ok = v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        return np.array(v) / np.linalg.norm(v) if ok else None

    known = [(i, label, unit(v)) for i, label, v in rows]
    pairs = [(a[0], b[0]) for a, b in itertools.combinations(known, 2)
             if a[1] is not None and a[1] == b[1] and a[2] is not None and b[2] is not None and len(a[2]) == len(b[2]) and a[2] @ b[2] >= 0.93]
    assert len(pairs) > 300
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in got} == grouped([r[0] for r in rows], pairs)
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in got)


def test_connected_follows_long_chains(spark, work):
    n = 300
    edges = spark.createDataFrame([(i * 7 % n, (i * 7 + 7) % n) for i in range(n - 1)] + [(1000, 1000), (2000, 1999)], "x long, y long")
    got = {r["id"]: r["component"] for r in connected(edges, work).collect()}
    assert got == {i: 0 for i in range(1, n)} | {2000: 1999}


@pytest.mark.parametrize("turned", [False, True])
def test_an_id_on_two_texts_keeps_the_links_of_both(spark, work, turned):
    first, second = "one two three four five six seven", " ".join(f"w{i}" for i in range(60))
    rows = [(5, first), (5, second), (9, second), (12, second + " more"), (3, first)]
    docs = spark.createDataFrame(rows[::-1] if turned else rows, "doc_id long, text string").coalesce(1)
    found = sorted((r["doc_id"], r["group_id"], r["n_links"]) for r in jaccard_join.near_texts(docs, work).collect())
    assert found == [(3, 3, 1), (5, 3, 1), (5, 5, 2), (9, 5, 2), (12, 5, 2)]

"""Whole jobs against the same calculation in NumPy, from the start that each job documents."""

import numpy as np
import pytest

from vecframe.plans import events, points, text


@pytest.fixture(scope="module")
def cloud(spark, sf001):
    """Ids and values of the valid points, in id order, and the saved centers."""
    rows = sorted(points.tables.valid_points(spark, sf001).select("point_id", "features").collect())
    start = points.tables.start_centers(spark, sf001)
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([start[c] for c in sorted(start)])


def nearest(x, centers):
    squares = ((x[:, None] - centers) ** 2).sum(2)
    return squares.argmin(1), np.sqrt(squares.min(1))


def means_fit(x, centers, steps=15, tol=0.1):
    """Centers and movement per step; no cluster of these tables loses all members."""
    moves = []
    for _ in range(steps):
        own, _ = nearest(x, centers)
        new = np.stack([x[own == c].mean(0) for c in range(len(centers))])
        moves.append(np.linalg.norm(new - centers, axis=1).sum())
        centers = new
        if moves[-1] <= tol:
            break
    return centers, moves


def medoid_step(ids, x, centers):
    """The member nearest each cluster's mean, ids in order so that the first of equal ones is the lowest."""
    own, _ = nearest(x, centers)
    chosen = []
    for c in range(len(centers)):
        at = np.flatnonzero(own == c)
        chosen.append(at[np.linalg.norm(x[at] - x[at].mean(0), axis=1).round(9).argmin()])
    return ids[chosen], x[chosen]


def medoids_fit(ids, x, centers, steps=15, tol=1.0):
    moves = []
    for _ in range(steps):
        names, new = medoid_step(ids, x, centers)
        moves.append(np.sqrt(np.linalg.norm(new - centers, axis=1)).mean())
        centers = new
        if moves[-1] <= tol:
            break
    return names, centers, moves


def check_assignment(rows, ids, x, centers, key="point_id"):
    own, distance = nearest(x, centers)
    got = {r[key]: (r["cluster"], r["distance"]) for r in rows}
    assert len(rows) == len(got) == len(ids)
    assert [got[i][0] for i in ids] == own.tolist()
    assert [got[i][1] for i in ids] == pytest.approx(distance.tolist())


def test_center_shift(spark, sf001, cloud):
    ids, x, start = cloud
    row = points.center_shift(spark, sf001).first()
    assert row["sum_shift"] == pytest.approx(means_fit(x, start, steps=1)[1][0])
    assert row["mean_sqrt_shift"] == pytest.approx(medoids_fit(ids, x, start, steps=1)[2][0])
    assert row["clusters"] == len(start)


def test_kmeans_jobs(spark, sf001, cloud):
    ids, x, start = cloud
    centers, moves = means_fit(x, start)
    own, distance = nearest(x, centers)
    for r in points.kmeans_centers(spark, sf001).collect():
        assert r["center"] == pytest.approx(centers[r["cluster"]].tolist())
        assert r["n"] == (own == r["cluster"]).sum()
    check_assignment(points.kmeans_assignments(spark, sf001).collect(), ids, x, centers)
    history = points.kmeans_history(spark, sf001).orderBy("iteration").collect()
    assert [r["diff"] for r in history] == pytest.approx(moves)
    cost = {r["cluster"]: r["sse"] for r in points.kmeans_cost(spark, sf001).collect()}
    assert cost == pytest.approx({c: (distance[own == c] ** 2).sum() for c in range(len(centers))})


def test_kmedoids_jobs(spark, sf001, cloud):
    ids, x, start = cloud
    names, centers, moves = medoids_fit(ids, x, start)
    found = points.kmedoids_medoids(spark, sf001).orderBy("cluster").collect()
    assert [r["medoid_id"] for r in found] == names.tolist()
    assert [r["n"] for r in found] == np.bincount(nearest(x, centers)[0]).tolist()
    check_assignment(points.kmedoids_assignments(spark, sf001).collect(), ids, x, centers)
    history = points.kmedoids_history(spark, sf001).orderBy("iteration").collect()
    assert [r["diff"] for r in history] == pytest.approx(moves)


def test_cluster_text_lines(spark, sf001, cloud, tmp_path):
    ids, x, start = cloud
    points.write_cluster_text(spark, sf001, out=str(tmp_path / "out"))
    lines = [r[0] for r in spark.read.text(str(tmp_path / "out/cluster_text")).collect()]
    own, _ = nearest(x, start)
    expected = sorted((int(c), *v) for c, v in zip(own, x.tolist()))
    got = sorted((int(c), *map(float, v.removesuffix("],1))").split(","))) for c, v in (line[1:].split(",([") for line in lines))
    assert got == expected


def test_clustering_of_raw_lines(spark, sf001):
    good = sorted(text.read_point_lines(spark, sf001).select("line_id", "features").collect())
    ids, x = np.array([r[0] for r in good]), np.array([r[1] for r in good])
    first = text.sample_k(text.read_point_lines(spark, sf001), "line_id", 10, 42).orderBy("rank").collect()
    start = np.array([r["features"] for r in first])
    check_assignment(text.kmeans_clustering(spark, sf001).collect(), ids, x, means_fit(x, start)[0], "line_id")
    names, centers, _ = medoids_fit(ids, x, start)
    got = {r["line_id"]: r["medoid_id"] for r in text.kmedoids_clustering(spark, sf001).collect()}
    assert got == dict(zip(ids.tolist(), names[nearest(x, centers)[0]].tolist()))


def logistic(x, y, eta=2e-6, lam=0.01, tol=0.075, steps=100):
    """Weights after every step of gradient ascent from 0, until a step is short against the weights."""
    w, trace = np.zeros(x.shape[1]), []
    for _ in range(steps):
        move = eta * (x.T @ (y - 1 / (1 + np.exp(-(x @ w)))))
        w = w + eta * lam * w + move
        trace.append(w)
        if np.linalg.norm(move) <= tol * np.linalg.norm(w):
            break
    return trace


def test_logistic_jobs(spark, sf001):
    test_ids = {r[0] for r in events.holdout_split(spark, sf001).filter("split = 'test'").collect()}
    rows = sorted(events.tables.valid_events(spark, sf001).select("event_id", "label", "features").collect())
    x, y = np.array([r[2] for r in rows]), np.array([r[1] for r in rows])
    held = np.array([r[0] in test_ids for r in rows])
    trace = logistic(x[~held], y[~held])
    fitted = events.logistic_fit(spark, sf001).orderBy("dim").collect()
    assert [r["weight"] for r in fitted] == pytest.approx(trace[-1].tolist())
    history = events.logistic_history(spark, sf001).orderBy("iteration").collect()
    assert len(history) == len(trace)
    assert history[0]["weights"] == pytest.approx(trace[0].tolist())
    score = events.logistic_accuracy(spark, sf001).first()
    assert (score["correct"], score["total"]) == (((x[held] @ trace[-1] > 0) == y[held]).sum(), held.sum())


def test_discretized_sets(spark, sf001):
    """Bins count the cuts below a value; cuts are values at even ranks of the sampled train events."""
    split = {r[0]: r[1] for r in events.holdout_split(spark, sf001).collect()}
    sample = {r[0] for r in events.sample_fraction(spark, sf001).collect()}
    rows = sorted(events.tables.valid_events(spark, sf001).select("event_id", "label", "features").collect())
    known = np.sort([r[2] for r in rows if split[r[0]] == "train" and r[0] in sample], axis=0)
    cuts = known[np.arange(1, 64) * (len(known) // 64)]
    got = {r["event_id"]: (r["split"], r["label"], r["bins"]) for r in events.discretize_sets(spark, sf001).collect()}
    assert got == {i: (split[i], label, [int((c < v).sum()) for c, v in zip(cuts.T, f)]) for i, label, f in rows}

"""Jobs that compare models or score new text, against NumPy and against the jobs that they combine."""

import uuid

import numpy as np
import pytest

from vecframe.operators import classification, clustering
from vecframe.plans import events, points, text


def test_compared_clusterings_cross_both_assignments(spark, sf001):
    means = {r["point_id"]: r["cluster"] for r in points.kmeans_assignments(spark, sf001).collect()}
    expected = {}
    for r in points.kmedoids_assignments(spark, sf001).collect():
        pair = means[r["point_id"]], r["cluster"]
        expected[pair] = expected.get(pair, 0) + 1
    got = {(r["kmeans_cluster"], r["kmedoids_cluster"]): r["n"] for r in points.compare_clusterings(spark, sf001).collect()}
    assert got == expected


def test_choice_of_k_matches_numpy(spark, sf001):
    x = np.array([r["features"] for r in points.tables.valid_points(spark, sf001).collect()])
    start = sorted(points.sample_k(spark, sf001, k=4).collect(), key=lambda r: r["rank"])
    got = points.kmeans_choose_k(spark, sf001, sizes=(2, 4)).collect()
    assert [r["k"] for r in got] == [2, 4]
    for row in got:
        centers = np.array([r["features"] for r in start[: row["k"]]])
        for step in range(1, 16):
            own = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
            kept = np.unique(own)
            new = np.stack([x[own == c].mean(0) for c in kept])
            moved = np.linalg.norm(new - centers[kept], axis=1).sum()
            centers = new
            if moved <= 0.1:
                break
        assert (row["iterations"], row["clusters"]) == (step, len(centers))
        assert row["cost"] == pytest.approx(((x[:, None] - centers) ** 2).sum(2).min(1).sum())


def _jobs(spark, run):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    run()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_runs_of_k_means_share_their_passes(spark):
    rng = np.random.default_rng(3)
    flat = spark.createDataFrame(rng.normal(size=(300, 2)).tolist(), "x0 double, x1 double")
    starts = [rng.normal(size=(k, 2)).tolist() for k in range(2, 12)]
    assert _jobs(spark, lambda: clustering.kmeans_runs(flat, starts, 2, max_iter=5, tol=0.0)) <= 6
    for start, (fit, _) in zip(starts, clustering.kmeans_runs(flat, starts, 2, max_iter=5, tol=0.0)):
        alone = clustering.kmeans(flat, dict(enumerate(start)), 2, max_iter=5, tol=0.0)
        assert [h[::2] for h in fit.history] == [h[::2] for h in alone.history]
        assert np.array(list(fit.centers.values())) == pytest.approx(np.array([alone.centers[c] for c in sorted(alone.centers)]))


def test_logistic_fits_share_their_passes(spark):
    rng = np.random.default_rng(4)
    rows = [(int(rng.integers(2)), i % 5, *rng.normal(size=2).tolist()) for i in range(300)]
    flat = spark.createDataFrame(rows, "label int, fold int, x0 double, x1 double")
    fits = []
    assert _jobs(spark, lambda: fits.extend(classification.logistic_fits(flat, 2, "fold", range(5), eta=0.01, tol=0.0, max_iter=6))) <= 6
    for fold, fit in enumerate(fits):
        alone = classification.logistic_fit(flat.filter(f"fold != {fold}"), 2, eta=0.01, tol=0.0, max_iter=6)
        assert fit.weights == pytest.approx(alone.weights)


def test_first_fold_is_the_held_out_split(spark, sf001):
    folds = events.cross_validate_classifiers(spark, sf001).collect()
    assert sorted((r["model"], r["fold"]) for r in folds) == [(m, f) for m in ("logistic", "naive_bayes") for f in range(5)]
    single = {r["model"]: (r["correct"], r["total"]) for r in events.compare_classifiers(spark, sf001).collect()}
    assert {r["model"]: (r["correct"], r["total"]) for r in folds if r["fold"] == 0} == single
    valid = events.tables.valid_events(spark, sf001).count()
    assert all(sum(r["total"] for r in folds if r["model"] == m) == valid for m in single)


def test_new_lines_are_scored_by_a_fit_on_all_earlier_ones(spark, sf001, tmp_path):
    rows = [r for r in text.read_labeled_lines(spark, sf001).collect() if r["label"] in (0, 1)]
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    w, steps, delta = np.zeros(x.shape[1]), 0, np.inf
    while delta > 0.075 and steps < 100:
        with np.errstate(over="ignore"):
            step = 2e-6 * (x * (y - 1 / (1 + np.exp(-x @ w)))[:, None]).sum(0)
        w = w + 2e-6 * 0.01 * w + step
        steps, delta = steps + 1, np.linalg.norm(step) / np.linalg.norm(w)
    out = str(tmp_path / "out")
    scored = text.score_new_lines(spark, sf001, out=out)
    saved = [r["weight"] for r in spark.read.parquet(f"{out}/weights").orderBy("dim").collect()]
    assert saved == pytest.approx(list(w), rel=1e-6)
    lines = text.tables.table(spark, sf001, "export_lines").count()
    assert scored.count() + spark.read.parquet(f"{out}/quarantine/export_lines").count() == lines
    assert all(r["prediction"] == (None if r["margin"] == 0 else int(r["margin"] > 0)) for r in scored.collect())


def test_text_folder_reads_every_file_and_line_break(spark, tmp_path):
    # Made-up files: a header, all three line breaks, a blank line and a line that is too short.
    good = ",".join(["1", *map(str, range(18))])
    (tmp_path / "in" / "more").mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_bytes(f"label,x\r\n{good}\r{good},,\n\n".encode())
    (tmp_path / "in" / "more" / "b.csv").write_bytes(f"-3.9{good[1:]}\n1,2".encode())
    out = str(tmp_path / "out")
    got = text.read_text_folder(spark, str(tmp_path / "in"), out=out).collect()
    assert sorted(r["label"] for r in got) == [-3, 1, 1]
    assert all(r["features"] == [float(v) for v in range(18)] for r in got)
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r["file_name"].rsplit("/", 1)[1], r["reason"]) for r in bad) == [
        ("a.csv", "bad_number"), ("a.csv", "blank"), ("b.csv", "wrong_length")]

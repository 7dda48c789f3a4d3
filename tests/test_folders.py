"""Jobs that start from a folder of text files, against the same work done by hand with NumPy."""

import numpy as np
import pytest

from vecframe.plans import folders
from vecframe.sources import text_lines


def write_files(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_lines_are_numbered_over_files_larger_than_a_block(spark, tmp_path, work):
    # Made-up lines: long and short ones, blank ones, and all three kinds of line ends.
    files = {
        "a.csv": "".join(f"{i}," + "x" * (i % 90) + "\n" for i in range(900)), "b.csv": "one\rtwo\r\nthree\n\n\nlast without an end",
        "c.csv": "", "d.csv": "".join(f"é{i}\n" for i in range(2000)),
    }
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = text_lines.number_lines(spark, write_files(tmp_path / "in", files), work).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [line for text in files.values() for line in text.replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n") if text]
    assert [(r["position"], r["line"]) for r in found] == list(enumerate(expected))


def test_logistic_from_folder_equals_numpy(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, folders.LD)).round(3)
    y = (x[:, 0] + x[:, 1] > 0).astype(int)
    lines = [f"{label}," + ",".join(map(str, row)) for label, row in zip(y, x)]
    lines[7], lines[20], lines[25] = "a header", "2," + lines[20][2:], ""  # made-up faults: two in test lines, one in train
    path = write_files(tmp_path / "in", {"1.csv": "\n".join(lines[:150]) + "\n", "2.csv": "\n".join(lines[150:]) + "\n"})
    out = str(tmp_path / "out")
    found = folders.logistic_from_folder(spark, path, eta=0.01, out=out).orderBy("position").collect()

    at = np.arange(400)
    good = ~np.isin(at, [7, 20, 25])
    train, test = good & (at % 5 > 0), good & (at % 5 == 0)
    w, delta, steps = np.zeros(folders.LD), 1.0, 0
    while delta > 0.075 and steps < 100:
        step = 0.01 * x[train].T @ (y[train] - 1 / (1 + np.exp(-x[train] @ w)))
        w = w + 0.01 * 0.01 * w + step
        delta, steps = np.linalg.norm(step) / np.linalg.norm(w), steps + 1
    margin = x[test] @ w
    assert [r["position"] for r in found] == at[test].tolist() and [r["label"] for r in found] == y[test].tolist()
    assert np.allclose([r["margin"] for r in found], margin) and [r["prediction"] for r in found] == (margin > 0).astype(int).tolist()
    report = spark.read.parquet(f"{out}/accuracy").first()
    assert (report["correct"], report["total"]) == (int(((margin > 0) == y[test]).sum()), int(test.sum()))
    assert spark.read.parquet(f"{out}/history").count() == steps
    assert sorted(r["value"] for r in spark.read.text(f"{out}/test_lines").collect()) == sorted(lines[::5])
    assert sorted((r["position"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect()) == [(7, "bad_number"), (25, "blank")]
    with pytest.raises(Exception, match="(?i)exists"):
        folders.logistic_from_folder(spark, path, out=out)


def test_clusters_are_placed_and_scored(spark, tmp_path):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(3, folders.PD)) * 20
    x = np.concatenate([c + rng.normal(size=(40, folders.PD)) for c in centers]).round(4)
    lines = [f"name {i}," + ",".join(map(str, row)) for i, row in enumerate(x)]
    path, out = write_files(tmp_path / "in", {"p.csv": "\n".join(["name,x", *lines, lines[0]])}), str(tmp_path / "out")
    placed = folders.cluster_folder_for_plot(spark, path, k=3, out=out).orderBy("position").collect()
    x = np.concatenate([x, x[:1]])
    assert [r["position"] for r in placed] == list(range(1, 122))
    own = np.array([[r["x"], r["y"]] for r in placed])
    values, vectors = np.linalg.eigh(np.cov(x.T))
    for k in range(2):
        axis = vectors[:, -1 - k] * np.sign(vectors[0, -1 - k])
        assert np.allclose(own[:, k], (x - x.mean(0)) @ axis, atol=1e-6)

    cluster = np.array([r["cluster"] for r in placed])
    scored = {r["cluster"]: r for r in folders.score_clustering_output(spark, f"{out}/cluster_text").collect()}
    apart = ((x[:, None] - x[None]) ** 2).sum(2)
    for c in np.unique(cluster):
        inside = cluster == c
        s = []
        for i in np.flatnonzero(inside):
            a = apart[i, inside].sum() / max(1, inside.sum() - 1)
            b = min((apart[i, cluster == o].mean() for o in np.unique(cluster) if o != c), default=np.nan)
            s.append(0.0 if inside.sum() == 1 else (b - a) / max(a, b))
        assert scored[c]["n"] == inside.sum() and scored[c]["cost"] == pytest.approx(((x[inside] - x[inside].mean(0)) ** 2).sum())
        assert scored[c]["silhouette"] == pytest.approx(np.mean(s))


def test_scores_of_odd_clusterings(spark, tmp_path):
    row = lambda c, v: f"({c},([{','.join([str(v)] * folders.PD)}],1))"
    one = write_files(tmp_path / "one", {"x": "\n".join([row(4, 1.5), row(4, 2.5), "(4,([1.0", ""])})
    assert [tuple(r) for r in folders.score_clustering_output(spark, one).collect()] == [(4, 2, pytest.approx(0.5 * folders.PD), None)]
    alone = write_files(tmp_path / "alone", {"x": "\n".join([row(1, 0.0), row(2, 1.0), row(2, 1.0)])})
    assert sorted(tuple(r) for r in folders.score_clustering_output(spark, alone).collect()) == [(1, 1, 0.0, 0.0), (2, 2, 0.0, 1.0)]
    assert folders.score_clustering_output(spark, write_files(tmp_path / "none", {"x": "nothing\n"})).count() == 0


def test_few_tasks_list_many_folders(spark, tmp_path):
    sc = spark.sparkContext
    most = 4 * sc.defaultParallelism
    for i in range(most + 40):
        (tmp_path / f"{i:04}").mkdir()
        (tmp_path / f"{i:04}" / "part.txt").write_text("1,2\n")
    sc.setJobGroup("listing", "list folders")
    lines = text_lines.read_lines(spark, str(tmp_path))
    stages = [s for j in sc.statusTracker().getJobIdsForGroup("listing") for s in sc.statusTracker().getJobInfo(j).stageIds]
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert stages and all(sc.statusTracker().getStageInfo(s).numTasks <= most for s in stages)
    assert lines.count() == most + 40

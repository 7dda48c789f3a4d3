"""Drift, feature selection and tuning over stored tables, against brute force on the same rows."""

import os

import numpy as np
import pytest

from vecframe.plans import events, reports, text
from vecframe.sources import tables


def test_drift_equals_a_comparison_at_every_value(spark, sf0001):
    found = {(r["export"], r["dim"]): (r["n"], r["ks"]) for r in reports.delivery_drift(spark, sf0001).collect()}
    known = np.array([r["features"] for r in text.read_labeled_lines(spark, sf0001).collect()])
    lines = text.text_lines.valid(text.text_lines.parse_labeled(tables.table(spark, sf0001, "export_lines"))).collect()
    exports = {}
    for r in lines:
        exports.setdefault(r["file_name"].split("-")[-1].removesuffix(".csv"), []).append(r["features"])
    assert {e for e, _ in found} == set(exports)
    for export, own in exports.items():
        own = np.array(own)
        for dim in range(own.shape[1]):
            at = np.concatenate([known[:, dim], own[:, dim]])
            share = lambda x: np.searchsorted(np.sort(x[:, dim]), at, side="right") / len(x)
            n, ks = found[export, dim]
            assert n == len(own) and ks == pytest.approx(np.abs(share(known) - share(own)).max(), abs=1e-12)


def test_features_are_dropped_as_by_hand(spark, sf0001):
    found = [tuple(r) for r in reports.select_features(spark, sf0001).orderBy("step").collect()]
    train, test = (sorted(map(tuple, part.collect())) for part in tables.binned_sets(spark, sf0001))
    counted, held = [r for i, r in enumerate(train) if i % 5], train[::5]
    labels = sorted({r[1] for r in counted})
    votes = np.zeros((len(labels), 18, 64), int)
    for _, label, bins in counted:
        votes[labels.index(label), range(18), bins] += 1

    def right(rows, dims):
        sums = np.array([[sum(v[j, r[2][j]] for j in dims) for v in votes] for r in rows])
        return sum(labels[k] == r[1] for k, r in zip(sums.argmax(1), rows))

    left, dropped = list(range(18)), None
    for step in range(18):
        if step:
            dropped = max(left, key=lambda d: (right(held, [j for j in left if j != d]), -d))
            left.remove(dropped)
        hits = right(test, left)
        assert found[step] == (step, dropped, right(held, left), hits, pytest.approx(hits / len(test)))


def test_tuning_chooses_on_validation_events(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    rows = events.tune_logistic(spark, sf0001, factors=(0.1, 0.3), tols=(0.075,), out=out).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == 2 and len(chosen) == 1 and all((r["test_accuracy"] is not None) == r["chosen"] for r in rows)
    assert chosen[0] == max(rows, key=lambda r: (r["correct"], -r["iterations"], -r["factor"]))
    assert spark.read.parquet(f"{out}/weights").count() == 18


def test_more_bins_than_events_give_no_row(spark, sf0001):
    found = events.choose_bins(spark, sf0001, choices=(2, 64, 100_000)).collect()
    compared = {r["model"]: r for r in events.compare_classifiers(spark, sf0001).collect()}["naive_bayes"]
    assert [r["bins"] for r in found] == [2, 64]
    assert (found[1]["correct"], found[1]["total"]) == (compared["correct"], compared["total"])


def test_copies_are_dropped_without_sorting(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for rows in (tables.valid_events(spark, folder), tables.valid_points(spark, folder)):
        assert "SortAggregate" not in rows._jdf.queryExecution().executedPlan().toString()


def test_discretized_lines_equal_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {r["line_id"]: r for r in text.discretize_train_test(spark, folder).collect()}
    split = {r["line_id"]: r["split"] for r in text.split_holdout_files(spark, folder).collect()}
    good = {r["line_id"]: r for r in text.read_labeled_lines(spark, folder).collect()}
    sampled = {r[0] for r in spark.createDataFrame([(i,) for i in good], "line_id long").filter(text.in_sample("line_id", 0.1, 42)).collect()}
    sample = np.sort([good[i]["features"] for i in good if split[i] == "train" and i in sampled], axis=0)
    cuts = sample[len(sample) // 64 * np.arange(1, 64)]
    assert found.keys() == good.keys()
    for i, r in found.items():
        assert (r["split"], r["label"]) == (split[i], good[i]["label"]) and r["bins"] == (cuts < np.array(good[i]["features"])).sum(0).tolist()

"""Small golden cases for binning, clustering, the classifiers and sampling."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecframe.functions.vectors import flat_columns
from vecframe.operators import binning, classification, clustering as C, metrics
from vecframe.operators.sampling import holdout_split, sample_fraction, sample_k
from vecframe.operators.vectors import check_dimensions, require_single_length, sum_vectors


# --- discretization ------------------------------------------------------------

def _columns(spark, columns):
    names = [f"x{j}" for j in range(len(columns))]
    return spark.createDataFrame([tuple(map(float, row)) for row in zip(*columns)], ", ".join(f"{n} double" for n in names)), names


def test_cuts_and_bins_with_repeated_values(spark, work):
    dim0, dim1 = [1, 2, 3, 4, 5, 6, 7, 8], [5, 5, 5, 5, 5, 5, 9, 9]
    cuts = binning.collect_cuts(binning.fit_cuts(*_columns(spark, [dim0, dim1]), work, bins=4))
    assert cuts == {0: [3.0, 5.0, 7.0], 1: [5.0, 5.0, 9.0]}
    rows = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(zip(dim0, dim1))],
                                 "id long, features array<double>")
    binned = binning.apply_bins(rows, cuts).orderBy("id").collect()
    assert [r["bins"][0] for r in binned] == [0, 0, 0, 1, 1, 2, 2, 3]
    assert [r["bins"][1] for r in binned] == [0, 0, 0, 0, 0, 0, 2, 2]


def test_cuts_and_bins_of_several_models_from_shared_passes(spark, work):
    rng = np.random.default_rng(5)
    flat, names = _columns(spark, np.round(rng.normal(size=(2, 700)), 1))  # rounding makes many ties
    choices = [2, 7, 64]
    each = binning.fit_cuts_of_each(flat, names, work, choices)
    cuts = {b: binning.collect_cuts(each.filter(F.col("bins") == b)) for b in choices}
    fine = binning.common_cuts(list(cuts.values()))
    binned = binning.apply_bins(flat.withColumn("features", F.array(*names)), fine, F.col("features"))
    for b in choices:
        assert cuts[b] == binning.collect_cuts(binning.fit_cuts(flat, names, work, b))
        for j in range(2):
            found = binned.select(names[j], binning.coarser_bin(fine, cuts[b], j, F.get("bins", F.lit(j))).alias("bin")).collect()
            assert all(r["bin"] == sum(c < r[names[j]] for c in cuts[b][j]) for r in found)


def test_too_few_rows_is_an_error(spark, work):
    with pytest.raises(ValueError, match="at least 4"):
        binning.fit_cuts(*_columns(spark, [[1, 2, 3]]), work, bins=4)


def test_bins_match_a_brute_force_count(spark, work):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=(500, 3)), 1)  # rounding makes many ties
    df = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(values)],
                               "id long, features array<double>")
    cuts = binning.collect_cuts(binning.fit_cuts(df.select(*flat_columns("features", 3)), ["x0", "x1", "x2"], work, bins=16))
    step = 500 // 16
    for j in range(3):
        assert cuts[j] == [float(np.sort(values[:, j])[(i + 1) * step]) for i in range(15)]
    got = {r["id"]: r["bins"] for r in binning.apply_bins(df, cuts).collect()}
    for i, row in enumerate(values):
        assert got[i] == [int(sum(c < x for c in cuts[j])) for j, x in enumerate(row)]


def test_approximate_cuts_stay_within_the_rank_bound(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=6400)
    cells = spark.createDataFrame([(0, float(v)) for v in values], "dim int, value double")
    cuts = binning.collect_cuts(binning.approx_fit_cuts(cells, bins=64, eps=0.001))[0]
    ordered = np.sort(values)
    step, slack = 100, 0.001 * 6400
    for i, c in enumerate(cuts):
        lo = np.searchsorted(ordered, c, "left")
        hi = np.searchsorted(ordered, c, "right") - 1
        target = (i + 1) * step
        assert lo - slack <= target <= hi + slack
    assert cuts == sorted(cuts)


def test_bin_occupancy_reports_empty_bins(spark):
    df = spark.createDataFrame([([0, 1],), ([0, 3],), ([2, 3],)], "bins array<int>")
    occ = {(r["dim"], r["bin"]): (r["n"], r["share"]) for r in binning.bin_occupancy(df, 2, 4).collect()}
    assert len(occ) == 8
    assert occ[(0, 0)] == (2, 2 / 3) and occ[(0, 1)] == (0, 0.0) and occ[(1, 3)] == (2, 2 / 3)


# --- clustering ----------------------------------------------------------------

POINTS = [[0, 0], [0, 2], [3, 1], [10, 10], [10, 12], [13, 11]]


def _flat(spark, points=POINTS):
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)],
                               "id long, features array<double>")
    return df.select("id", *flat_columns("features", 2))


def test_kmeans_golden_case(spark):
    flat = _flat(spark)
    fit = C.kmeans(flat, {0: [0.0, 0.0], 1: [0.0, 2.0]}, 2)
    assert fit.centers == {0: [1.0, 1.0], 1: [11.0, 11.0]}
    assert [round(h[1], 6) for h in fit.history] == [12.240642, 4.260274, 0.0]
    final = {r["id"]: r["cluster"] for r in C.assign_nearest(flat, fit.centers).collect()}
    assert [final[i] for i in range(6)] == [0, 0, 0, 1, 1, 1]


def test_assignment_ties_go_to_the_lowest_cluster(spark):
    flat = _flat(spark, [[1, 1]])
    row = C.assign_nearest(flat, {5: [0.0, 1.0], 2: [2.0, 1.0]}).first()
    assert row["cluster"] == 2 and row["distance"] == 1.0


def test_kmedoids_golden_case(spark):
    flat = _flat(spark)
    fit = C.kmedoids(flat, {0: [0.0, 0.0], 1: [0.0, 2.0]}, "id", 2, tol=1.0)
    assert fit.medoid_ids == {0: 0, 1: 3}
    assert [round(h[1], 6) for h in fit.history] == [1.789291, 0.0]


def test_empty_cluster_drops_out(spark):
    flat = _flat(spark)
    fit = C.kmeans(flat, {0: [0.0, 0.0], 1: [0.0, 0.0]}, 2, max_iter=1)
    assert sorted(fit.centers) == [0]
    assert fit.history[0][2] == 1


def test_medoids_are_members_and_kmeans_cost_never_rises(spark):
    rng = np.random.default_rng(11)
    pts = np.concatenate([rng.normal(loc=c, size=(60, 2)) for c in ([0, 0], [6, 6], [0, 8])]).tolist()
    flat = _flat(spark, pts)
    init = {i: pts[i * 60] for i in range(3)}
    costs, centers = [], dict(init)
    for _ in range(4):
        a = C.assign_nearest(flat, centers)
        costs.append(a.agg(F.sum(F.col("distance") ** 2)).first()[0])
        centers = C.collect_centers(C.cluster_means(a, 2), 2)
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    fit = C.kmedoids(flat, init, "id", 2, tol=0.0)
    for c, mid in fit.medoid_ids.items():
        assert [float(x) for x in pts[mid]] == fit.centers[c]


# --- vector tables ---------------------------------------------------------------

def test_dimension_report_and_guard(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0],), (None,), ([3.0, None],)], "features array<double>")
    assert sorted(((r["n_values"], r["rows"]) for r in check_dimensions(df).collect()), key=repr) == \
        sorted([(2, 2), (1, 1), (None, 1)], key=repr)
    with pytest.raises(ValueError, match="one length"):
        require_single_length(df)


def test_sum_of_no_rows(spark):
    empty = spark.createDataFrame([], "x0 double, x1 double")
    assert [(r["dim"], r["total"], r["n"]) for r in sum_vectors(empty, 2).collect()] == [(0, 0.0, 0), (1, 0.0, 0)]


# --- classifiers -------------------------------------------------------------------

def test_vote_counts_are_additive_and_keep_unseen_rows(spark):
    train = spark.createDataFrame(
        [(0, [0, 0])] * 4 + [(1, [0, 1]), (1, [1, 1])], "label int, bins array<int>"
    )
    priors = {r["label"]: r["prior"] for r in classification.class_priors(train).collect()}
    assert priors == {0: 4 / 6, 1: 2 / 6}
    like = classification.feature_likelihoods(train).collect()
    sums = {}
    for r in like:
        sums[(r["label"], r["dim"])] = sums.get((r["label"], r["dim"]), 0) + r["likelihood"]
    assert all(math.isclose(v, 1.0) for v in sums.values())
    test = spark.createDataFrame([(1, [0, 1]), (2, [1, 1]), (3, [2, 2]), (4, None), (5, [0, 0, 9])], "event_id long, bins array<int>")
    for inline in (classification.INLINE_COUNTS, 1):  # scored in place, and by a join with the model
        model = classification.fit_votes(train, inline=inline)
        assert (model.counts is None) == (inline == 1)
        got = {r["event_id"]: (r["prediction"], r["votes"], r["tied"])
               for r in classification.predict_votes(model, test, "event_id").collect()}
        assert got == {1: (0, 4, False), 2: (1, 3, False), 3: (0, 0, True), 4: (0, 0, True), 5: (0, 8, False)}


def test_logistic_golden_steps_and_zero_margin(spark):
    rows = [(1, 1.0, 0.0), (1, 2.0, 1.0), (0, 0.0, 1.0), (0, 1.0, 3.0)]
    train = spark.createDataFrame(rows, "label int, x0 double, x1 double")
    fit = classification.logistic_fit(train, 2, eta=0.1, lam=0.01, tol=0.075, max_iter=2)
    (i1, d1, w1), (i2, d2, w2) = fit.history
    assert (i1, i2) == (1, 2)
    assert [round(v, 6) for v in w1] == [0.1, -0.15] and round(d1, 6) == 1.0
    assert [round(v, 6) for v in w2] == [0.203764, -0.271671] and round(d2, 6) == 0.470354
    test = spark.createDataFrame([(1, 0.0, 0.0)], "label int, x0 double, x1 double")
    scored = classification.logistic_predict(test, fit.weights)
    assert scored.first()["prediction"] is None
    assert metrics.accuracy(scored).first().asDict() == {"correct": 0, "total": 1, "accuracy": 0.0}


def test_zero_gradient_stops_with_null_delta(spark):
    train = spark.createDataFrame([(1, 0.0), (0, 0.0)], "label int, x0 double")
    fit = classification.logistic_fit(train, 1, eta=0.1)
    assert fit.history == [(1, None, [0.0])]


# --- sampling ----------------------------------------------------------------------

def test_holdout_takes_every_fifth_position(spark, work):
    ids = [100 + 3 * i for i in range(12)]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "id long").repartition(4)
    split = {r["id"]: r["split"] for r in holdout_split(df, "id", work).collect()}
    assert sorted(i for i, s in split.items() if s == "test") == [ids[0], ids[5], ids[10]]


def test_samples_are_reproducible_and_nested(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "event_id")
    small = {r[0] for r in sample_fraction(df, "event_id", 0.05).collect()}
    large = {r[0] for r in sample_fraction(df.repartition(7), "event_id", 0.2).collect()}
    assert small <= large and 150 < len(small) < 350
    k = sample_k(df, "event_id", k=10).collect()
    assert [r["rank"] for r in sorted(k, key=lambda r: r["rank"])] == list(range(10))
    again = sample_k(df.repartition(3), "event_id", k=10).collect()
    assert sorted((r["rank"], r["event_id"]) for r in k) == sorted((r["rank"], r["event_id"]) for r in again)

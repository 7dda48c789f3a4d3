"""Whole jobs on the shared embeddings at the 0.01 scale, against independently computed results."""

from vecframe.plans import shared


def test_kmeans_sizes(spark, sf001):
    sizes = {r["cluster"]: r["n"] for r in shared.kmeans_embedding_sizes(spark, sf001).collect()}
    assert [sizes[c] for c in range(10)] == [42, 53, 44, 57, 48, 52, 58, 50, 52, 44]


def test_kmedoids_medoids(spark, sf001):
    rows = shared.kmedoids_embedding_medoids(spark, sf001).orderBy("cluster").collect()
    assert [r["medoid_id"] for r in rows] == [170, 314, 48, 111, 75, 159, 6, 305, 328, 96]
    assert {r["iterations"] for r in rows} == {3}


def test_logistic_on_derived_label(spark, sf001):
    row = shared.logistic_embedding_derived(spark, sf001).first()
    assert (row["iterations"], row["correct"], row["total"]) == (9, 94, 100)


def test_vote_classifier_on_derived_label(spark, sf001):
    row = shared.naive_bayes_embedding_derived(spark, sf001).first()
    assert (row["correct"], row["total"], row["ties"]) == (90, 100, 1)

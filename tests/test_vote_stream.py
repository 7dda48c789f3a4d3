"""Stored vote counts take in new lines once each, whatever their order and however often the job stops."""

from collections import Counter

import numpy as np
import pytest

from vecframe.operators import classification
from vecframe.streaming import jobs

DIMS, BINS = 18, 4
SCHEMA = "line_id long, file_name string, line string"


def _rows(seed, n, first):
    """Made-up measurements with many ties, and the lines that hold them."""
    rng = np.random.default_rng(seed)
    rows = [(int(rng.integers(-1, 3)), [round(float(x), 1) for x in rng.normal(size=DIMS)]) for _ in range(n)]
    rows[1] = rows[0]
    lines = [(first + i, "made_up.csv", ", ".join(map(str, [label, *x])) + ",,") for i, (label, x) in enumerate(rows)]
    return rows, lines


@pytest.fixture()
def job(spark, tmp_path, work):
    earlier, lines = _rows(1, 90, 0)
    # Made-up broken lines: a header, a missing field and an empty line.
    lines += [(1000, "made_up.csv", "label,x1"), (1001, "made_up.csv", "1,2,3"), (1002, "made_up.csv", "")]
    jobs.start_vote_counts(spark.createDataFrame(lines, SCHEMA), str(tmp_path / "model"), work, BINS)

    def arrive(lines):
        frame = spark.createDataFrame(lines, SCHEMA)
        frame.repartition(2).write.mode("append").parquet(str(tmp_path / "landing"))
        jobs.await_all(jobs.update_vote_counts(
            spark, str(tmp_path / "landing"), frame.schema, str(tmp_path / "model"), str(tmp_path / "bad"), str(tmp_path / "state")))

    return earlier, arrive, str(tmp_path / "model"), str(tmp_path / "bad")


def _expected(earlier, rows):
    values = np.sort(np.array([x for _, x in earlier]), axis=0)
    cuts = values[[(i + 1) * (len(earlier) // BINS) for i in range(BINS - 1)]]
    return Counter((label, j, int((cuts[:, j] < x[j]).sum())) for label, x in [*earlier, *rows] for j in range(DIMS))


def _counts(spark, model):
    return {(r["label"], r["dim"], r["bin"]): r["n"] for r in jobs.read_vote_counts(spark, model).collect()}


def test_counts_grow_with_every_delivery(spark, job):
    earlier, arrive, model, bad = job
    assert _counts(spark, model) == _expected(earlier, [])
    one, lines = _rows(2, 30, 2000)
    arrive([*lines[::-1], (2100, "made_up.csv", "1,NaN")])
    assert _counts(spark, model) == _expected(earlier, one)
    two, lines = _rows(3, 25, 3000)
    arrive([(3100, "made_up.csv", ""), *lines])
    assert _counts(spark, model) == _expected(earlier, one + two)
    assert {r["line_id"] for r in spark.read.parquet(bad).collect()} == {2100, 3100}


def test_vote_counts_need_no_state_and_ignore_a_replayed_batch(spark, job, tmp_path):
    earlier, arrive, model, _ = job
    rows, lines = _rows(5, 30, 2000)
    arrive(lines)
    assert not (tmp_path / "state" / "counts" / "state").exists()
    spark.read.parquet(f"{model}/arrived").filter("batch_id = 0").localCheckpoint().write.mode("append").parquet(f"{model}/arrived")
    assert _counts(spark, model) == _expected(earlier, rows)


def test_stored_counts_predict_like_a_fit_on_the_lines(spark, job):
    earlier, _, model, _ = job
    values = np.sort(np.array([x for _, x in earlier]), axis=0)
    cuts = values[[(i + 1) * (len(earlier) // BINS) for i in range(BINS - 1)]]
    rows = [(i, label, [int((cuts[:, j] < x[j]).sum()) for j in range(DIMS)]) for i, (label, x) in enumerate(earlier)]
    binned = spark.createDataFrame(rows, "id long, label int, bins array<int>")
    stored = classification.predict_votes(classification.stored_votes(jobs.read_vote_counts(spark, model)), binned, "id")
    fitted = classification.predict_votes(classification.fit_votes(binned), binned, "id")
    assert sorted(stored.collect()) == sorted(fitted.collect())


def test_started_counts_are_not_replaced(spark, job, work):
    _, lines = _rows(4, 90, 0)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        jobs.start_vote_counts(spark.createDataFrame(lines, SCHEMA), job[2], work, BINS)

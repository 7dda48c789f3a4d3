"""Jobs write to exactly the folder that the caller names, and never over an earlier output."""

import os

import pytest
from pyspark.errors import AnalysisException

from vecframe.functions import vectors as V
from vecframe.functions.text import parse_cluster_line
from vecframe.plans import binned, text


@pytest.mark.parametrize("job,parts", [
    (text.split_holdout_files, ("test_lines", "train_lines")),
    (binned.binned_round_trip, ("binned/train", "binned/test")),
    (text.discretize_train_test, ("binned/train", "binned/test", "quarantine")),
])
def test_second_run_into_the_same_folder_fails(spark, sf001, tmp_path, job, parts):
    out = str(tmp_path / "out")
    job(spark, sf001, out=out)
    assert all(os.path.isdir(os.path.join(out, p)) for p in parts)
    with pytest.raises(AnalysisException, match="already exists"):
        job(spark, sf001, out=out)


def test_main_entry_writes_quarantine_and_history(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    row = text.logistic_regression_accuracy(spark, sf001, out=out).first()
    history = spark.read.parquet(f"{out}/history").orderBy("iteration").collect()
    assert [r["iteration"] for r in history] == list(range(1, row["iterations"] + 1))
    rejected = text.quarantine_bad_labeled_lines(spark, sf001)
    assert spark.read.parquet(f"{out}/quarantine").exceptAll(rejected).count() == 0


def test_cluster_line_ends_at_the_last_bracket(spark):
    rows = [("(3,([1.0,2.5],1))",), ("(3,([1.0,2.5],1))\r",), ("(3,([1.0,2.5],1))\n",)]
    got = spark.createDataFrame(rows, "line string").select(parse_cluster_line("line").isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, False]


def test_adding_vectors_of_different_lengths_names_both(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception, match="lengths 2 and 1"):
        df.select(V.add("a", "b")).collect()

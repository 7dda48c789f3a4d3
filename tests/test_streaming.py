"""Running totals count every event once, however late and in whatever order it arrives."""

import os

import pytest
from frames import assert_same_rows

from vecframe.plans import events
from vecframe.sources import tables
from vecframe.streaming import jobs


@pytest.fixture()
def landing(spark, sf0001, tmp_path):
    """Three deliveries, the latest events first, each days apart from the next."""
    path = str(tmp_path / "landing")
    rows = tables.table(spark, sf0001, "collisions")
    days = "datediff(loaded_at, date'2026-02-01')"
    for part in (f"{days} > 60", f"{days} <= 30", f"{days} > 30 and {days} <= 60"):
        rows.filter(part).coalesce(1).write.mode("append").parquet(path)
    return path


def test_run_sums_keep_events_out_of_order(spark, sf0001, landing, tmp_path):
    schema = spark.read.parquet(landing).schema
    jobs.run_feature_sums(spark, landing, schema, str(tmp_path / "sums"), str(tmp_path / "state")).awaitTermination()
    got = jobs.read_run_feature_sums(spark, str(tmp_path / "sums"))
    expected = events.sum_vectors_by_run(spark, sf0001)
    assert_same_rows(got.select(expected.columns).collect(), expected.collect())


def _batches(state):
    return len([f for f in os.listdir(f"{state}/commits") if f.isdigit()])


def test_state_shares_follow_the_cores(spark, sf0001, landing, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        jobs.assign_points(spark, landing, spark.read.parquet(landing).withColumnRenamed("event_id", "point_id").schema, {0: [0.0] * 18},
                           str(tmp_path / "assigned"), str(tmp_path / "state"), d=18).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    shares = [f for f in os.listdir(tmp_path / "state" / "state" / "0") if f.isdigit()]
    assert 0 < len(shares) <= 2 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("job, read", [(jobs.run_feature_sums, jobs.read_run_feature_sums), (jobs.daily_class_counts, jobs.read_daily_class_counts)])
def test_totals_ignore_a_replayed_batch_and_keep_no_state(spark, landing, tmp_path, job, read):
    sink, state = str(tmp_path / "totals"), tmp_path / "state"
    job(spark, landing, spark.read.parquet(landing).schema, sink, str(state)).awaitTermination()
    assert os.listdir(state / "state") == ["0"]  # only the ids seen
    assert _batches(state) == 3
    once = read(spark, sink).collect()
    spark.read.parquet(sink).filter("batch_id = 1").localCheckpoint().write.mode("append").parquet(sink)
    assert_same_rows(read(spark, sink).collect(), once)

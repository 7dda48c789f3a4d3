"""Parsing of raw labeled, point and clustering text lines."""

import random

import pytest
from pyspark.sql import functions as F

from vecframe.functions.text import format_cluster_line, parse_cluster_line
from vecframe.sources import text_lines


def _lines(spark, lines):
    rows = [(i, "f.csv", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_labeled_lines_parse_and_reject(spark):
    lines = [
        "1.0e+00,0.5,-2",      # label 1, scientific style
        "1.9,   3, 4",         # label truncates toward zero
        "0,3,4,",              # trailing comma ignored
        "p7,3,4",              # field 0 must be a number here
        "0,,4",                # empty field
        "   ",                 # blank
        "0,NaN,4",             # non-finite
        "1,2",                 # too short
        "-0.5, 3 ,4",          # label -0.5 truncates to 0
        "2.0,1,1",             # any integer label is kept
    ]
    parsed = text_lines.parse_labeled(_lines(spark, lines), d=2).orderBy("line_id").collect()
    got = [(r["label"], r["features"], r["reason"]) for r in parsed]
    assert got == [
        (1, [0.5, -2.0], None),
        (1, [3.0, 4.0], None),
        (0, [3.0, 4.0], None),
        (None, None, "bad_number"),
        (None, None, "bad_number"),
        (None, None, "blank"),
        (None, None, "non_finite"),
        (None, None, "wrong_length"),
        (0, [3.0, 4.0], None),
        (2, [1.0, 1.0], None),
    ]


def test_line_breaks_after_trailing_commas(spark):
    lines = ["1,2,3,,\n", "1, 2 ,3\r\n", "1,2,3,\u0085", "1,2,3, \n"]
    parsed = text_lines.parse_labeled(_lines(spark, lines), d=2).orderBy("line_id").collect()
    assert [r["features"] for r in parsed] == [[2.0, 3.0], [2.0, 3.0], None, None]


def test_point_lines_keep_the_name_unparsed(spark):
    lines = [
        "p7,3,4",
        "  名前 with spaces ,1e0, -2.5",
        ",1,2",                # empty name is kept
        "x,1,2,3",             # wrong length
        "x,1,n/a",             # bad number
        "x,Infinity,1",        # infinite
    ]
    parsed = text_lines.parse_points(_lines(spark, lines), d=2).orderBy("line_id").collect()
    got = [(r["tag"], r["features"], r["reason"]) for r in parsed]
    assert got == [
        ("p7", [3.0, 4.0], None),
        ("名前 with spaces", [1.0, -2.5], None),
        ("", [1.0, 2.0], None),
        (None, None, "wrong_length"),
        (None, None, "bad_number"),
        (None, None, "non_finite"),
    ]


def test_valid_and_rejected_partition_the_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/collision_lines.parquet")
    parsed = text_lines.parse_labeled(lines)
    good = text_lines.valid(parsed).count()
    bad = text_lines.rejected(parsed).count()
    assert good + bad == lines.count()
    assert good > 0 and bad > 0


@pytest.mark.parametrize(
    "line,expected",
    [
        ("(3,([1.0,2.5],1))", (3, [1.0, 2.5])),
        ("(-1,([4.2E-4,-0.4517,12.0],1))", (-1, [4.2e-4, -0.4517, 12.0])),
        ("(0,([NaN,Infinity],1))", (0, [float("nan"), float("inf")])),
        ("(3,([1.0,2.5],1)", None),     # cut short
        ("", None),                      # blank
        ("(3,([],1))", None),            # no numbers
        ("(3, ([1.0],1))", None),        # spaces are not part of the form
        ("(3,([__import__('os')],1))", None),  # made up for the test: code is never evaluated
    ],
)
def test_cluster_line_grammar(spark, line, expected):
    row = spark.createDataFrame([(line,)], "line string").select(parse_cluster_line("line").alias("p")).first()
    if expected is None:
        assert row["p"] is None
    else:
        cluster, features = expected
        assert row["p"]["cluster"] == cluster
        assert [repr(v) for v in row["p"]["features"]] == [repr(v) for v in features]


def test_cluster_text_round_trip_is_exact(spark):
    rnd = random.Random(7)
    vectors = [[rnd.uniform(-1e6, 1e6) * 10 ** rnd.randint(-12, 12) for _ in range(8)] for _ in range(200)]
    vectors.append([0.1, -0.0, 5e-324, 1.7976931348623157e308, 1 / 3, 2.0, -12.0, 4.2e-4])
    df = spark.createDataFrame([(i % 10, v) for i, v in enumerate(vectors)], "cluster int, features array<double>")
    lines = df.select(format_cluster_line("cluster", "features").alias("line"))
    back = lines.select(parse_cluster_line("line").alias("p")).select("p.cluster", "p.features").collect()
    assert [(r["cluster"], r["features"]) for r in back] == [(i % 10, v) for i, v in enumerate(vectors)]
    assert all(" " not in r["line"] for r in lines.collect())
    assert lines.filter(F.col("line").startswith("(")).count() == len(vectors)

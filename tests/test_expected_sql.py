"""Each job with expected-result SQL returns the same rows as that SQL run in DuckDB."""

import os

import duckdb
import pytest

from frames import assert_same_rows
from vecframe.plans import binned, events, points, reports, shared, text
from vecframe.plans.sql import expected_sql

MODULES = (binned, events, points, reports, shared, text)
SQL = expected_sql()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


# The regular 0.01 scale, and a small copy with nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, folder, duck, name):
    result = duck.execute(SQL[name])
    expected_cols = [d[0] for d in result.description]
    expected = result.fetchall()
    df = job(name)(spark, folder)
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected)

"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection with the tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from blotter.session import local_session

TABLES = ["incident_reports", "report_lines", "districts", "offense_categories"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="blotter-tests-", dir="/tmp")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "ckpt"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="blotter-out-", dir="/tmp")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm_value(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm_value(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is not None, str(type(v)), v) if not isinstance(v, tuple) else (True, "t", str(v))
                 for v in row)


def assert_same_rows(spark_df, con, sql, ordered=False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"

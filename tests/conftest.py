"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from gridlens.session import ensure_checkpoint_dir, get_session

TABLES = [
    "campus_region",
    "building_info",
    "meter_info",
    "alert_rule_conf",
    "energy_readings",
    "sensor_messages",
    "usage_split",
    "alert_history",
    "quality_log",
    "saving_advice",
    "training_supplement",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[8]", shuffle_partitions=8, app_name="gridlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if not os.path.exists(path):
            continue
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"create view {name} as select * from read_parquet('{source}')")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    return duck_for(tables_dir)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, b in zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (int, float)) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame holds the same rows (and column names) as the SQL statement."""
    result = con.sql(sql)
    assert df.columns == list(result.columns)
    expected = [tuple(_norm(v) for v in r) for r in result.fetchall()]
    assert_same_rows(rows_of(df), expected)

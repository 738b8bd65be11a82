"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from demandspark.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _normal(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    cols = list(frame.columns)
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_normal(v) for v in rec))
    return sorted(out, key=_sort_key), cols


def assert_same_rows(spark_df, sql: str, folder: str, rel_tol: float = 1e-6):
    """Compare a Spark result with a DuckDB query as multisets of rows."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g_rows, cols = rows_of(got)
    w_rows, _ = rows_of(want)
    assert len(g_rows) == len(w_rows), f"row count {len(g_rows)} != {len(w_rows)}"
    for g, w in zip(g_rows, w_rows):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b or (hasattr(a, "__eq__") and str(a) == str(b)), (c, g, w)

"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from courtside.session import get_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = get_session("local[*]", app_name="courtside-tests", shuffle_partitions=8,
                          extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``data_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return float(v)
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return str(t.to_pydatetime())
    if isinstance(v, dt.date):
        return str(dt.datetime(v.year, v.month, v.day))
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_value(x) for x in v])
    return str(v)


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples (times in UTC), sorted with doubles rounded to 4 places."""
    return sorted(
        (tuple(_value(x) for x in row) for row in pdf.astype(object).itertuples(index=False, name=None)),
        key=_sort_key,
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    want = duck_pdf[list(got.columns)]
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_same(u, v) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} expected {bad[0][1]}"

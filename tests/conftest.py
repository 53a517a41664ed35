"""Shared fixtures: one local Spark session, the test-data folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from tessera.session import build_session


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd); it must be given by TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session(app="tessera-tests", master="local[8]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    """Run SQL with DuckDB over every parquet table of ``root`` registered under its name."""
    con = duckdb.connect()
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return value
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]

    def key(row):
        out = []
        for v in row:
            if isinstance(v, float):
                out.append((1, round(v, 6), ""))
            elif v is None:
                out.append((0, 0, ""))
            elif isinstance(v, (int, bool)):
                out.append((1, v, ""))
            else:
                out.append((2, 0, str(v)))
        return out

    return sorted(rows, key=key)


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-6):
    """Same columns, same number of rows and equal rows in any order (floats with tolerance)."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    for i, (a, b) in enumerate(zip(_rows(got), _rows(expected))):
        for col, x, y in zip(got.columns, a, b):
            if x is None or y is None:
                assert x is None and y is None, (i, col, a, b)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (i, col, a, b)
            else:
                assert x == y, (i, col, a, b)

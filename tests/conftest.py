"""Shared fixtures: one local Spark session, the test-data folders, and a
comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
from collections import Counter
import glob
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from periodmart.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "periodmart-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="periodmart-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``data_dir`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{f}')")
    return con


def _canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date, np.datetime64)):
        s = str(pd.Timestamp(v))
        return s[:-9] if s.endswith(" 00:00:00") else s
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (float, np.floating)):
        return str(int(v)) if float(v).is_integer() else repr(float(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as sorted text tuples, so results compare as bags regardless of types."""
    out = df.astype(object).copy()
    for c in out.columns:
        out[c] = out[c].map(_canon)
    out = out.fillna("\0NULL")
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_bag(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = canonical(got), canonical(expected)
    rows_a = Counter(map(tuple, a.itertuples(index=False)))
    rows_b = Counter(map(tuple, b.itertuples(index=False)))
    if rows_a != rows_b:
        only_a = list((rows_a - rows_b).elements())[:5]
        only_b = list((rows_b - rows_a).elements())[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows\nonly in result: {only_a}\nonly expected: {only_b}")

"""Shared fixtures: a local session, the test-data folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from revmine.plans import sql as job_sql
from revmine.session import local_session

TABLES = ("review", "business", "reviewer", "rating_train", "rating_valid")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="revmine-test-ckpt-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="revmine-test-")


def norm(v):
    """Comparable form of a cell: floats to 6 places, nested values to tuples."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        r = round(float(v), 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.date | np.datetime64):
        return str(np.datetime64(v, "us"))
    try:
        if not isinstance(v, str) and pd.isna(v):
            return None
        if isinstance(v, pd.Timestamp):
            return str(np.datetime64(v.to_datetime64(), "us"))
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf, columns):
    return sorted((tuple(norm(x) for x in row) for row in pdf[columns].itertuples(index=False, name=None)),
                  key=repr)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def spark_rows(df):
    """Collect through Python rows (no Arrow), keeping nested values as Rows and lists."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)


@pytest.fixture()
def oracle():
    """Compare a job's DataFrame with its DuckDB statement over the same folder."""
    def check(df, name, data_dir, nonempty=True):
        got = spark_rows(df)
        want = duck(data_dir).sql(job_sql.statement(name)).df()
        assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
        a, b = rows_of(got, list(got.columns)), rows_of(want, list(got.columns))
        if nonempty:
            assert len(b) > 0, f"{name}: statement returned no rows"
        assert len(a) == len(b), f"{name}: {len(a)} rows, expected {len(b)}"
        for x, y in zip(a, b):
            assert x == y, f"{name}: {x} != {y}"
        return got
    return check

"""Shared fixtures: one local Spark session and DuckDB views over the stored test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from forumlens.schemas import FORUM_TABLES
from forumlens.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(TEST_DATA_DIR, "sf0.001")
MEDIUM = os.path.join(TEST_DATA_DIR, "sf0.01")
LARGE = os.path.join(TEST_DATA_DIR, "sf0.1")
ODD = os.path.join(TEST_DATA_DIR, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="forumlens-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forumlens-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for files a test writes."""
    return tempfile.mkdtemp(prefix="run-")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FORUM_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def rows_of(frame) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in frame.collect()]


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)

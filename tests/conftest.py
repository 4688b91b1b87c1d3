"""Shared fixtures: a local session, the table folders and DuckDB views."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from tessera.session import build_session


def _data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; it must be set."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="tessera-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables() -> str:
    """The sf0.01 tables."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    """The sf0.001 tables."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(tables):
    return duck_views(tables)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-")

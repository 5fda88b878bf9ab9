"""Shared fixtures: one local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from drivewatch.session import build_session

PROJECT_TABLES = ["smart_raw", "smart_typed", "topic_messages", "listener_posts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="drivewatch-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.sql.adaptive.enabled": "true", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="drivewatch-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="drivewatch-test-")

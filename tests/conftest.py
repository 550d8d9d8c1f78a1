"""Shared fixtures for the Spark session and test data sources."""

import os
import uuid
from itertools import count
from pathlib import Path

import pytest

from coachtally.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_source


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use only the C1 JIT compiler, which is faster for the suite's thousands of short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        # Limit the completed query plans retained in memory, since the suite runs thousands.
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("coachtally tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_source(tmp_path):
    """Return a factory that writes tables, given as lists of dicts, to a new source directory."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shifting_clocks(spark):
    """Use a session time zone with daylight saving time, where some local times don't exist."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield

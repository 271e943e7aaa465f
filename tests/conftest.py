"""Shared fixtures: the suite-wide Spark session, test tables and streaming harness."""

import os
from pathlib import Path

import pytest

from streamwatch.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import StreamHarness, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session whose time zone has DST and a half-hour offset, to expose time zone bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "streamwatch-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored_dir(data_root):
    """Directory of tables with realistic traffic (sf0.01)."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables: nulls, ties, duplicates and window boundaries."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def rig(spark, tmp_path):
    """A streaming test harness. Any queries still active are stopped on teardown."""
    yield StreamHarness(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()

"""Shared fixtures for the Spark session and the test table directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from wordahead.runtime import BROADCAST_LIMIT_CONF_KEY


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder of sample tables in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # A UTC+05:45 offset exposes any result that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.001")
    )


@pytest.fixture(scope="session")
def awkward_tables(sample_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(
        Path(sample_tables), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_tables(sample_tables, tmp_path_factory) -> str:
    return write_empty_tables(Path(sample_tables), tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str | int]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limit_broadcasts(configure):
    """Lower the broadcast limit for one test so small inputs exercise the large-data code paths."""
    return lambda size_bytes: configure({BROADCAST_LIMIT_CONF_KEY: size_bytes})

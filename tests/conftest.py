"""Shared fixtures for the Spark session and the input data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_chain import write_edge_case_tables


def get_test_data_dir(name: str) -> str:
    """Return the path of the dataset `name` under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", help="compare jobs with their SQL on this folder of TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session in a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfcast-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: 200 series with realistic demand and data quality issues."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a few series that cover all the edge cases and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def compared_dir(request: pytest.FixtureRequest, awkward_dir: str) -> str:
    """Return the directory for comparing jobs with SQL: `--tables` if set, otherwise the edge-case data."""
    dataset_name = request.config.getoption("--tables", None)
    return get_test_data_dir(dataset_name) if dataset_name else awkward_dir

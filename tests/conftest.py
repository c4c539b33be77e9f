"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import InputFolder
from tillhouse.session import build_session
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a non-UTC zone with DST, since results must not depend on time zone."""
    session_dir = tmp_path_factory.mktemp("session")
    settings = {
        "spark.checkpoint.dir": str(session_dir / "shared"),
        "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("tests", master="local[*]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def keep_time_zone(spark):
    """Restore the time zone afterwards, as the CLI reuses the active session and sets it to UTC."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """An input directory of edge cases: nulls, ties, duplicates and boundary values."""
    return InputFolder(tmp_path_factory.mktemp("awkward")).add(
        **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An input directory in which every table except stores is empty."""
    return InputFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def inputs(tmp_path) -> InputFolder:
    return InputFolder(tmp_path / "inputs")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """A data lake whose path requires URL encoding."""
    return Lake(spark, str(tmp_path / "the lake"))

"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cohortlens.session import build_session
from tests import awkward_tables
from tests.helpers import LARGE_TABLE_SETTINGS, settings


def tables_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cohortlens tests", local_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return tables_folder("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return tables_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory) -> str:
    """Return a directory of the `tiny` tables plus edge cases, each split across several files."""
    return awkward_tables.write_edge_case_tables(
        tiny, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory) -> str:
    """Return a directory with an empty copy of every table."""
    return awkward_tables.write_empty_tables(tiny, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-table execution plans for the duration of a test."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["one task", "many tasks"])
def either_size(request) -> None:
    """Parametrize a test over the small-table and large-table execution plans."""
    if request.param == "many tasks":
        request.getfixturevalue("as_if_large")

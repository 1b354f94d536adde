"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cornerwise.session import configured, start_session
from tests.support.tables import LARGE_DATA_SETTINGS, write_skewed_copy

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("cornerwise-tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


def sample_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def skewed_dir(data_dir, tmp_path_factory) -> str:
    return write_skewed_copy(data_dir, tmp_path_factory.mktemp("skewed"))


@pytest.fixture(params=["given", "skewed"])
def any_dir(request) -> str:
    """Run a test on the sample tables, then on a skewed, dirtier copy with the large-data settings."""
    if request.param == "given":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("skewed_dir")

"""Shared local SparkSession and data fixtures. TEST_DATA_DIR points to the directory containing the sample datasets."""

import os
from pathlib import Path

import pytest

from fitloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_sets():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_sets):
    return str(data_sets / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_sets):
    return str(data_sets / os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture(scope="session")
def large_dir(data_sets):
    return str(data_sets / "sf0.1")

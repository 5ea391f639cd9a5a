"""Shared fixtures: one local Spark session and the dataset folders.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cartwheel.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[8]", "cartwheel-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="cartwheel-test-ck-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="cartwheel-test-")

"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` samples (and the
``odd`` copy with nulls, repeated rows and repeated keys) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("qastar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # A cluster names its shared folder in spark.checkpoint.dir; a test session has none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="qastar-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")

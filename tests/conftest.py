"""Shared fixtures: a local Spark session and the folder of stored test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quotewin-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotewin-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's checkpoint directory."""
    from quotewin.scratch import fresh_folder

    return fresh_folder(spark, "test")

"""Shared fixtures: a local Spark session and the sample table folders.

The folder holding the sample tables (sf0.001, sf0.01, sf0.1 and odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from eventlens.session import apply_defaults

DATA_ROOT = os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventlens-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("eventlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.default.parallelism", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", scratch)
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    apply_defaults(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{DATA_ROOT}/odd"


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="eventlens-case-")

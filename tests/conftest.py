"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

# Spark hands timestamps to Python as naive local times; pin the process
# zone so collected values compare as UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("quote_responses", "news_pages", "news_documents", "news_exports", "volume_metrics")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and odd table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tickerlake-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_root():
    """A fresh folder for one test's lake."""
    return tempfile.mkdtemp(prefix="tickerlake-test-")

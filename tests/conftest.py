"""Shared Spark session and table locations for the tests.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
``TEST_DATA_DIR`` environment variable. Each test session writes its tables
and checkpoints under a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository checkout.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)
    scratch = tempfile.mkdtemp(prefix="storeloom-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("storeloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("storeloom.jobs.shareContext", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")

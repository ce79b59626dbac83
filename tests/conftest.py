"""Shared fixtures: one local Spark session per test run and the test tables.

The folder holding the sf0.001 / sf0.01 / sf0.1 table sets comes from the
``TEST_DATA_DIR`` environment variable; tests that need the tables are skipped
when it is not set.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

from tickflow.session import LOCAL_CONF, RECOMMENDED_CONF


def _data_dir() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


# Collected timestamps are naive local times; pin the process to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickflow-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("tickflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g"))
    for key, value in {**RECOMMENDED_CONF, **LOCAL_CONF}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = _data_dir()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")

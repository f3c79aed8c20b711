"""Shared fixtures: a local Spark session, the sample table folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests_support import duck


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set", allow_module_level=True)
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ordermart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="ordermart-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    odd = os.path.join(os.path.dirname(_data_root().rstrip("/")), "odd")
    candidate = os.path.join(_data_root(), "odd")
    return candidate if os.path.isdir(candidate) else odd


@pytest.fixture(scope="session")
def small_duck(small_tables):
    return duck(small_tables)


@pytest.fixture(scope="session")
def odd_duck(odd_tables):
    return duck(odd_tables)


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder under the session's shared folder for one test."""
    from ordermart.session import run_folder

    return run_folder(spark, "tests")

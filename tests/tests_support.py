"""Locating the sample table folders for the tests, and reading them with DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest


def sample_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con

"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is read from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from panelspark.session import build_session

TABLES = ["stat_tables", "export_files", "export_lines", "region_codes", "region_aliases",
          "boundary_features", "region_code_periods"]


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelspark-test-")
    session = build_session(
        app_name="panelspark-tests", master="local[4]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.panelspark.output.dir": f"{scratch}/output",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The tables with nulls, repeated rows and repeated keys, beside the scale-factor folders."""
    path = f"{data_dir()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd table set beside the scale-factor folders")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con

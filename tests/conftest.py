"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from comparing import data_root

TABLE_NAMES = [
    "teacher",
    "student",
    "course",
    "enrollment",
    "registration_requests",
    "grade_updates",
    "deletion_requests",
    "csv_records",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lectern-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lectern-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(sf001, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()

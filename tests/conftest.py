"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is read from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = [
    "weather_pages",
    "weather_obs",
    "insurance",
    "digit_images",
    "dataset_versions",
    "runs",
    "trial_reports",
    "staged_trials",
    "model_metadata",
    "champions",
    "score_requests",
    "score_responses",
    "checkpoint_files",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="cairn-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cairn-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    return duck_for(tables_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)

"""Shared fixtures: one local Spark session, the test table folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ridelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_tables(data_root: str) -> str:
    """The smallest table folder."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root: str) -> str:
    """Tables with NULLs, repeated rows and repeated keys, beside the scale folders."""
    inside = os.path.join(data_root, "odd")
    return inside if os.path.isdir(inside) else os.path.join(os.path.dirname(os.path.normpath(data_root)), "odd")


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    for name in ("trips", "legacy_trips", "zones", "bases", "zone_fees"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def normalise(rows) -> list[tuple]:
    """Rows as comparable tuples: floats to nine digits, since the order of addition may differ.

    They are first moved off the exact halves, which would round either way.
    """

    def plain(v):
        if not isinstance(v, float):
            return v
        return "NaN" if math.isnan(v) else float(f"{v * (1 + 1e-12):.9g}")

    return [tuple(plain(v) for v in r) for r in rows]


@pytest.fixture
def scratch(spark: SparkSession) -> str:
    """A fresh folder path under the session's work folder."""
    from ridelens.session import fresh_work_dir

    return fresh_work_dir(spark, "test")

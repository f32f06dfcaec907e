"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 exports
(and, when present, `odd`, a small export full of NULLs, copies and variants).
"""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

EXPORT_TABLES = ("dim_customers", "dim_engineers", "dim_exchanges", "fact_orders", "fact_fault_tickets",
                 "fact_engineer_visits")


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def export_dirs() -> list[str]:
    """The exports the comparison tests run on: sf0.01, and the odd tables when shipped."""
    base = data_dir()
    return [str(p) for p in (base / "sf0.01", base / "odd") if p.is_dir()]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("faultline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="faultline-tests-"))
    return session


@pytest.fixture(scope="session")
def random_exports(spark) -> list[str]:
    """Two random exports full of odd rows (see tests/random_data.py)."""
    from tests.random_data import write_export

    return [write_export(spark, seed) for seed in (3, 17)]


def duck(export_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the export's tables registered under their own names."""
    con = duckdb.connect()
    for name in EXPORT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{export_dir}/{name}.parquet'")
    return con


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded to 9 places so engines' last bits agree."""
    def cell(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, sql: str, export_dir: str) -> None:
    expected = normalise(duck(export_dir).sql(sql).fetchall())
    got = normalise(df.collect())
    assert len(got) == len(expected)
    assert got == expected

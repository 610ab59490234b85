"""Shared fixtures: one local Spark session and DuckDB views over the same
Parquet tables.  TEST_DATA_DIR names the folder that holds sf0.001, sf0.01,
sf0.1 and odd."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from comptoir.session import RECOMMENDED_CONF

LANDED_TABLES = ("achats_csv", "clients_csv", "source_objects", "achats_uploads", "clients_uploads")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="comptoir-tests-")
    builder = (SparkSession.builder.master("local[8]").appName("comptoir-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-9):
    """Spark's rows equal the SQL's rows as multisets; doubles to ``rel_tol``."""
    cur = duck(data_dir).execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)

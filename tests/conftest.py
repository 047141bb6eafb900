"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from apotheca.session import apply_recommended_conf

TABLES = ("drug_classes", "outlets", "daily_uploads", "dispense_lines", "arrival_notifications")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("apotheca-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="apotheca-ckpt-"))
    yield session


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the chain's tables of ``folder`` as views named after them."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (dt.datetime, dt.date, str, int, bool)) or v is None:
        return v
    return str(v)


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(type(x)), repr(x)) for x in r))


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark answer equals the SQL answer as a multiset of rows, with the same column names."""
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns)
    expected = normalized_rows(rel.fetchall())
    actual = normalized_rows(spark_df.collect())
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a == e

"""Shared fixtures: a local Spark session, the test-data folders and result comparison."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = [
    "customer_source", "customer_history", "customer_current",
    "address_source", "address_history", "address_current",
    "customeraddress_source", "customeraddress_history", "customeraddress_current",
    "sales_territory", "state_province", "address_type",
    "customer_changes", "layer_versions", "layer_references", "layer_segments",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("lakeloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000) if v.microsecond == 0 else
                (int(v.replace(microsecond=0).timestamp()) * 1_000_000 + v.microsecond))
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if isinstance(v, float):
        return round(v, 6)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` with timestamps as UTC epoch microseconds (independent of time zones)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    ts_fields = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.TimestampType)}
    for row in df.select(*cols).collect():
        out.append(tuple(("ts", v) if i in ts_fields and v is not None else _norm_value(v) for i, v in enumerate(row)))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    return names, [tuple(_norm_value(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = collections.Counter(spark_rows(df))
    want = collections.Counter(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"

"""Key-range extraction: every row once, in even ranges, and only from tables with the declared types."""

from __future__ import annotations

import bisect
import collections
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame, readwriter
from pyspark.sql import functions as F

from lakeloom.cli import main
from lakeloom.errors import SchemaMismatchError
from lakeloom.plans.misc_jobs import lake_source_extract_even
from lakeloom.sources.extract import extract_file_table_in_ranges, jdbc_custom_schema, read_jdbc_in_ranges
from lakeloom.sources.layer import Layer
from lakeloom.sources.tables import read_table
from lakeloom.spec import CUSTOMER, TABLES
from tests.conftest import data_root, spark_rows


@pytest.fixture
def fake_database(spark, odd, monkeypatch):
    """Stands in for a database: Spark's JDBC reader is replaced by reads of the file copies of the operational
    tables, by the query or the predicates it is given."""
    # Two made-up rows with a NULL split key, which the first range must pick up.
    extra = spark.createDataFrame(
        [(None, 1, "AC0000000001", "S", bytes(16), None), (None, None, "ac0000000002 ", " i", bytes(range(16)), None)],
        CUSTOMER.schema,
    )
    tables = {f"db_{name}": read_table(spark, f"{odd}/{name}_source.parquet", spec) for name, spec in TABLES.items()}
    tables["db_customer"] = tables["db_customer"].unionByName(extra)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    calls = []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        calls.append({"table": table, "predicates": predicates, "properties": dict(properties or {})})
        parts = [spark.sql(f"SELECT * FROM {table} WHERE {p}") for p in predicates or ["1 = 1"]]
        return reduce(DataFrame.unionByName, parts)

    monkeypatch.setattr(readwriter.DataFrameReader, "jdbc", jdbc)
    return tables, calls


def test_jdbc_ranges_return_every_row_once(spark, fake_database):
    tables, calls = fake_database
    got = read_jdbc_in_ranges(spark, "jdbc:example://db/sales", "db_customer", CUSTOMER, 7, {"user": "reader"})
    assert collections.Counter(spark_rows(got)) == collections.Counter(spark_rows(tables["db_customer"]))
    split = calls[-1]
    assert len(split["predicates"]) == 7 and "IS NULL" in split["predicates"][0]
    assert split["properties"]["customSchema"] == jdbc_custom_schema(CUSTOMER)
    assert got.where("customerid IS NULL").count() == 2


def test_jdbc_ranges_are_even_whatever_the_gaps(spark, fake_database):
    keys = [*range(700), *range(10**12, 10**12 + 90), *[5] * 400, *range(10**15, 10**15 + 10)]
    rows = spark.createDataFrame([(k, 1, "AC", "S", b"", None) for k in keys], CUSTOMER.schema)
    rows.createOrReplaceTempView("db_gaps")
    read_jdbc_in_ranges(spark, "jdbc:example://db/sales", "db_gaps", CUSTOMER, 8, {})
    counts = [rows.where(p).where("customerid <> 5").count() for p in fake_database[1][-1]["predicates"]]
    assert sum(counts) == len([k for k in keys if k != 5]) and max(counts) <= 1.1 * len(keys) / 8


def test_a_database_table_with_another_type_is_not_read(spark, fake_database):
    tables, calls = fake_database
    tables["db_customer"].withColumn("modifieddate", F.col("modifieddate").cast("string")).drop("territoryid").createOrReplaceTempView("db_wrong")
    with pytest.raises(SchemaMismatchError, match="missing column territoryid; column modifieddate is string"):
        read_jdbc_in_ranges(spark, "jdbc:example://db/sales", "db_wrong", CUSTOMER, 4, {})
    assert len(calls) == 1
    tables["db_customer"].select(F.col("customerid").cast("int"), *CUSTOMER.columns[1:], F.lit(1).alias("internal")).createOrReplaceTempView("db_narrow")
    assert read_jdbc_in_ranges(spark, "jdbc:example://db/sales", "db_narrow", CUSTOMER, 4, {}).columns == CUSTOMER.columns


def test_an_empty_database_table(spark, fake_database):
    fake_database[0]["db_customer"].where("false").createOrReplaceTempView("db_empty")
    assert read_jdbc_in_ranges(spark, "jdbc:example://db/sales", "db_empty", CUSTOMER, 4, {}).count() == 0


def test_command_line_runs_the_lake_from_a_database(spark, fake_database, tmp_path):
    tables, _ = fake_database
    args = ["--table", "all", "--jdbc-url", "jdbc:example://db/sales", "--jdbc-table", "db_{}", "--lake", str(tmp_path)]
    rows = main([*args, "--mode", "full"], spark=spark)["rows"]
    assert {name: rows[f"{name}_history"] for name in TABLES} == {name: tables[f"db_{name}"].count() for name in TABLES}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_even_extract_of_all_tables(spark, folder):
    folder = os.path.join(data_root(), folder)
    rows = lake_source_extract_even(spark, folder).collect()
    for name, spec in TABLES.items():
        keys = sorted(r[0] for r in read_table(spark, f"{folder}/{name}_source.parquet", spec).select(spec.keys[0]).collect())
        often = collections.Counter(keys).most_common(1)[0][0]
        ranges = sorted((r for r in rows if r["table_name"] == name), key=lambda r: r["range_no"])
        assert len(ranges) <= 8 and sum(r["row_count"] for r in ranges) == len(keys)
        assert all(a["last_key"] < b["first_key"] for a, b in zip(ranges, ranges[1:]))
        for r in ranges:
            held = keys[bisect.bisect_left(keys, r["first_key"]) : bisect.bisect_right(keys, r["last_key"])]
            assert len(held) == r["row_count"] and len(held) - held.count(often) <= 1.1 * len(keys) / 8


def test_custom_schema_names_declared_types():
    assert jdbc_custom_schema(CUSTOMER) == (
        "customerid BIGINT, territoryid INT, accountnumber STRING, customertype STRING, rowguid BINARY, modifieddate TIMESTAMP"
    )


def test_command_line_loads_from_a_database(spark, fake_database, tmp_path, monkeypatch):
    tables, calls = fake_database
    table = tables["db_customer"]
    monkeypatch.setenv("JDBC_USER", "reader")
    monkeypatch.setenv("JDBC_PASSWORD", "made-up for the test")
    args = ["--table", "customer", "--jdbc-url", "jdbc:example://db/sales", "--jdbc-table", "db_customer", "--history", str(tmp_path / "h")]
    main([*args, "--mode", "full"], spark=spark)
    history = Layer(spark, str(tmp_path / "h"), CUSTOMER)
    assert collections.Counter(spark_rows(history.read())) == collections.Counter(spark_rows(table))
    assert calls[-1]["properties"]["user"] == "reader" and "password" in calls[-1]["properties"]
    main([*args, "--mode", "incremental"], spark=spark)
    unmatched = table.where("customerid is null or modifieddate is null").count()
    assert history.read().count() == table.count() + unmatched


def test_command_line_rejects_a_source_without_a_declared_column(spark, sf_small, tmp_path):
    read_table(spark, f"{sf_small}/customer_source.parquet", CUSTOMER).drop("customertype").write.parquet(str(tmp_path / "s"))
    with pytest.raises(SchemaMismatchError, match="customertype"):
        main(["--table", "customer", "--mode", "full", "--source", str(tmp_path / "s"), "--history", str(tmp_path / "h")], spark=spark)


def test_file_extract_scans_once(spark, sf_small):
    path = f"{sf_small}/customer_source.parquet"
    got = extract_file_table_in_ranges(spark, path, CUSTOMER, 5)
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert collections.Counter(spark_rows(got)) == collections.Counter(spark_rows(read_table(spark, path, CUSTOMER)))

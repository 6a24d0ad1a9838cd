"""Extraction and the command-line dispatch, run as jobs over a snapshot folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.cli import dispatch, parse_args
from lakeloom.plans.context import JobRun
from lakeloom.plans.lake import for_each_table
from lakeloom.sources.extract import extract_file_table_in_ranges, with_range_numbers
from lakeloom.spec import CUSTOMER, TABLES


# Parallel reads of an operational table: each range is one connection (or one filtered scan),
# so the count follows what the source can serve, not the size of the cluster.
EXTRACT_RANGES = 8


def customer_source_extract(spark: SparkSession, folder: str, ranges: int = EXTRACT_RANGES) -> DataFrame:
    """Extract the customer source in parallel key ranges with the declared schema.

    Here the operational table is the source snapshot stored as files; against a database the
    same split is made by :func:`lakeloom.sources.extract.read_jdbc_in_ranges`.
    """
    run = JobRun(spark, folder, "customer-source-extract")
    return extract_file_table_in_ranges(spark, run.snapshots.path("customer_source"), CUSTOMER, ranges)


def lake_source_extract_even(spark: SparkSession, folder: str, ranges: int = EXTRACT_RANGES) -> DataFrame:
    """Extract the three operational tables in key ranges of even size, however unevenly the keys are spread.

    Columns and types are checked first. Each table is written with a folder per range; the result has a row
    for each of them with its first and last key and its rows."""
    run = JobRun(spark, folder, "lake-source-extract")
    sources = {name: run.source(spec) for name, spec in TABLES.items()}  # all are checked before any is written

    def extract(name, spec):
        key, path = spec.keys[0], f"{run.lake.root}/extract/{name}"
        with_range_numbers(sources[name], key, ranges).hint("rebalance", "range_no").write.partitionBy("range_no").parquet(path)
        rows = spark.read.schema(spec.schema).parquet(path)
        return rows.groupBy(F.lit(name).alias("table_name"), "range_no").agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count("*").alias("row_count"))

    return reduce(DataFrame.unionByName, for_each_table(extract).values())


def lake_entry_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Drive the command-line entry point: adopt the given layers, then an incremental load and
    a refresh of the customer table, each as its own command."""
    run = JobRun(spark, folder, "lake-entry-dispatch")
    history = f"{run.lake.root}/history/customer"
    current = f"{run.lake.root}/current/customer"
    commands = [
        ["--mode", "adopt", "--layer", "history", "--source", run.snapshots.path("customer_history"), "--history", history],
        ["--mode", "adopt", "--layer", "current", "--source", run.snapshots.path("customer_current"), "--current", current],
        ["--mode", "incremental", "--source", run.snapshots.path("customer_source"), "--history", history],
        ["--mode", "refresh", "--history", history, "--current", current],
    ]
    for cmd in commands:
        dispatch(spark, parse_args(["--table", "customer", *cmd]))
    return run.lake.current(CUSTOMER).read()

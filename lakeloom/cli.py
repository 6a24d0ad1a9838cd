"""Command-line entry point: run one load for one table.

    python -m lakeloom.cli --table customer --mode incremental \\
        --source /data/customer_source.parquet --history /lake/history/customer

Modes: ``full`` and ``seed`` replace history with the source (``seed`` keeps ``--limit``
rows), ``incremental`` appends unseen versions to history, ``rebuild`` replaces current
with the latest rows of history, ``refresh`` upserts them into current, and ``adopt``
registers an existing Parquet dataset (``--source``) as the history or current layer.

With ``--table all`` the whole lake under ``--lake`` is run from the snapshot folder
``--snapshots`` (``<table>_source.parquet`` for each table), in mode ``incremental``,
``full`` or ``bootstrap``.

With ``--jdbc-url`` and ``--jdbc-table`` the source is read from a database. With ``--table all`` and
``--jdbc-url`` the whole lake is; the tables are called ``customer``, ``address`` and ``customeraddress`` there, or
as ``--jdbc-table`` says with ``{}`` in place of that name (``sales.{}``).
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.lake import RUN_MODES, run_lake
from lakeloom.plans.loads import load_full, load_incremental, rebuild, refresh
from lakeloom.session import build_session
from lakeloom.sources.extract import read_jdbc_in_ranges
from lakeloom.sources.layer import Lake, Layer
from lakeloom.sources.tables import SnapshotFolder, check_schema, read_table
from lakeloom.spec import TABLES, TableSpec

MODES = ("full", "seed", "incremental", "rebuild", "refresh", "adopt", "bootstrap")


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="lakeloom", description="Run one lake load for one table.")
    p.add_argument("--table", required=True, choices=[*sorted(TABLES), "all"])
    p.add_argument("--mode", required=True, choices=MODES)
    p.add_argument("--source", help="Parquet dataset of the source snapshot (or the dataset to adopt)")
    p.add_argument("--jdbc-url", help="read the source from this database instead; user and password come from JDBC_USER and JDBC_PASSWORD")
    p.add_argument("--jdbc-table", help="table to read with --jdbc-url; with --table all a pattern such as sales.{}")
    p.add_argument("--jdbc-ranges", type=int, default=8, help="parallel connections of a database read")
    p.add_argument("--history", help="root folder of the history layer")
    p.add_argument("--current", help="root folder of the current layer")
    p.add_argument("--layer", choices=("history", "current"), default="history", help="layer adopted by --mode adopt")
    p.add_argument("--limit", type=int, default=10, help="rows kept by --mode seed")
    p.add_argument("--snapshots", help="with --table all: folder of <table>_source.parquet datasets")
    p.add_argument("--lake", help="with --table all: root folder of the lake")
    return p.parse_args(argv)


def read_database(spark: SparkSession, args: argparse.Namespace, spec: TableSpec, table: str) -> DataFrame:
    """A database table. Fails if a declared column is missing or has another type."""
    names = {"user": "JDBC_USER", "password": "JDBC_PASSWORD"}
    properties = {k: os.environ[v] for k, v in names.items() if v in os.environ}
    return read_jdbc_in_ranges(spark, args.jdbc_url, table, spec, args.jdbc_ranges, properties)


def read_source(spark: SparkSession, args: argparse.Namespace, spec: TableSpec) -> DataFrame:
    """The source snapshot, from files or a database. Fails if a declared column is missing."""
    if args.jdbc_url:
        if not args.jdbc_table:
            raise SystemExit("--jdbc-url needs --jdbc-table")
        return read_database(spark, args, spec, args.jdbc_table)
    if not args.source:
        raise SystemExit(f"--mode {args.mode} needs --source or --jdbc-url")
    check_schema(spark.read.parquet(args.source), spec)
    return read_table(spark, args.source, spec)


def dispatch(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run the load ``args`` describe and return what was published."""
    if args.table == "all":
        return dispatch_lake(spark, args)
    if args.mode == "bootstrap":
        raise SystemExit("--mode bootstrap needs --table all")
    spec = TABLES[args.table]

    def need(name: str) -> str:
        value = getattr(args, name)
        if not value:
            raise SystemExit(f"--mode {args.mode} needs --{name}")
        return value

    if args.mode == "adopt":
        layer = Layer(spark, need(args.layer), spec)
        version = layer.adopt(need("source"), {"job": "adopt", "table": spec.name})
        return {"table": spec.name, "mode": args.mode, "layer": args.layer, "version": version}
    if args.mode in ("full", "seed", "incremental"):
        history = Layer(spark, need("history"), spec)
        source = read_source(spark, args, spec)
        if args.mode == "incremental":
            version = load_incremental(source, history)
        else:
            version = load_full(source, history, limit=args.limit if args.mode == "seed" else None)
        return {"table": spec.name, "mode": args.mode, "layer": "history", "version": version}
    history = Layer(spark, need("history"), spec).read()
    current = Layer(spark, need("current"), spec)
    version = rebuild(history, current) if args.mode == "rebuild" else refresh(history, current)
    return {"table": spec.name, "mode": args.mode, "layer": "current", "version": version}


def dispatch_lake(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run every table through both layers, from a snapshot folder or a database."""
    if args.mode not in RUN_MODES or not (args.snapshots or args.jdbc_url) or not args.lake:
        raise SystemExit(f"--table all needs --snapshots or --jdbc-url, --lake and a mode in {RUN_MODES}")
    if args.jdbc_url:
        sources = {name: read_database(spark, args, spec, (args.jdbc_table or "{}").format(name)) for name, spec in TABLES.items()}
    else:
        snapshots = SnapshotFolder(spark, args.snapshots)
        for name, spec in TABLES.items():
            check_schema(snapshots.raw(f"{name}_source"), spec)
        sources = {name: snapshots.table(spec, "source") for name, spec in TABLES.items()}
    counts = run_lake(Lake(spark, args.lake), sources, args.mode)
    rows = {f"{r.table_name}_{r.layer}": r.row_count for r in counts.collect()}
    return {"table": "all", "mode": args.mode, "rows": rows}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    result = dispatch(spark or build_session(f"lakeloom-{args.table}-{args.mode}"), args)
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()

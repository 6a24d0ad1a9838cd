"""Runs over all three tables: the nightly incremental run, the full reload and the first run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans.context import JobRun
from lakeloom.plans.loads import load_full, rebuild, stage_incremental, stage_refresh
from lakeloom.sources.layer import Lake, PendingCommit
from lakeloom.spec import TABLES

def for_each_table(work) -> dict:
    """Run ``work(name, spec)`` for every table at once, one thread per table.

    The tables' loads are independent, so their Spark jobs can share the cluster; each table's
    own steps still run in order. The first error is raised once all threads have finished.
    """
    with ThreadPoolExecutor(max_workers=len(TABLES), thread_name_prefix="lakeloom-table") as pool:
        futures = {name: pool.submit(work, name, spec) for name, spec in TABLES.items()}
        return {name: f.result() for name, f in futures.items()}


def layer_counts(lake: Lake) -> DataFrame:
    """Rows in each published layer of the lake, read back from the layers."""
    frames = []
    for name, spec in TABLES.items():
        for layer_name in ("history", "current"):
            layer = lake.layer(spec, layer_name)
            if layer.exists():
                frames.append(
                    layer.read().agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(name).alias("table_name"), F.lit(layer_name).alias("layer"), "row_count")
                )
    return reduce(lambda a, b: a.unionByName(b), frames)


def publish_incremental(lake: Lake, sources: dict[str, DataFrame]) -> dict[str, list[tuple[PendingCommit, int]]]:
    """For each table: incremental history load, then refresh of current from the new history.
    Returns both commits of every table with the versions they published.

    All rows are written before any are published, so a run that has to fail (say, on ambiguous
    keys in one table) leaves all six layers as they were.
    """

    def stage(name, spec):
        loaded = stage_incremental(sources[name], lake.history(spec))
        return loaded, stage_refresh(loaded.rows(), lake.current(spec))

    staged = for_each_table(stage)
    return {name: [(commit, commit.publish()) for commit in commits] for name, commits in staged.items()}


def incremental_run(lake: Lake, sources: dict[str, DataFrame]) -> DataFrame:
    """The nightly run over all tables; returns the row count of every layer."""
    publish_incremental(lake, sources)
    return layer_counts(lake)


def incremental_run_report(lake: Lake, sources: dict[str, DataFrame]) -> DataFrame:
    """The nightly run over all tables; returns what it did to each layer: the version published and
    the rows appended, updated (matched, even if no value changed) and inserted, counted while they were written."""
    rows = []
    for name, ((loaded, history_version), (refreshed, current_version)) in publish_incremental(lake, sources).items():
        rows.append((name, "history", history_version, loaded.counts["rows"], 0, 0))
        rows.append((name, "current", current_version, 0, refreshed.counts["updated"], refreshed.counts["inserted"]))
    return lake.spark.createDataFrame(rows, "table_name string, layer string, version long, rows_appended long, rows_updated long, rows_inserted long")


def full_reload(lake: Lake, sources: dict[str, DataFrame], seed: dict[str, int] | None = None) -> DataFrame:
    """For each table: full history load, then a rebuild of current.

    Tables named in ``seed`` start with that many rows and catch up with the rest of the source in a
    second load. It adds exactly the rows that the seed left out, ties and NULL versions
    included, so history equals the source either way.
    """

    def load_then_rebuild(name, spec):
        history = lake.history(spec)
        limit = (seed or {}).get(name)
        load_full(sources[name], history, limit=limit)
        if limit is not None:
            history.append(sources[name].select(*spec.columns).exceptAll(history.read()), {"job": "catch-up", "table": name})
        rebuild(history.read(), lake.current(spec))

    for_each_table(load_then_rebuild)
    return layer_counts(lake)


RUN_MODES = ("incremental", "full", "bootstrap")


def run_lake(lake: Lake, sources: dict[str, DataFrame], mode: str, seed: dict[str, int] | None = None) -> DataFrame:
    """Take every table through both layers: ``incremental`` (the nightly run), ``full`` (full
    loads and rebuilds) or ``bootstrap`` (the first run: as ``full``, but tables named in ``seed``
    load that many rows first and the rest in a catch-up)."""
    if mode == "incremental":
        return incremental_run(lake, sources)
    if mode == "full":
        return full_reload(lake, sources)
    if mode == "bootstrap":
        return full_reload(lake, sources, seed)
    raise ValueError(f"unknown mode {mode!r}; expected one of {RUN_MODES}")


def _sources(run: JobRun) -> dict[str, DataFrame]:
    return {name: run.source(spec) for name, spec in TABLES.items()}


def _given_lake(spark: SparkSession, folder: str, label: str) -> JobRun:
    run = JobRun(spark, folder, label)
    for spec in TABLES.values():
        run.adopt(spec, "history")
        run.adopt(spec, "current")
    return run


def lake_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run, starting from the given history and current layers."""
    run = _given_lake(spark, folder, "lake-incremental-run")
    return run_lake(run.lake, _sources(run), "incremental")


def lake_incremental_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run from the given layers, with what it published in each."""
    run = _given_lake(spark, folder, "lake-incremental-run-report")
    return incremental_run_report(run.lake, _sources(run))


def lake_full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Full loads then rebuilds: the only route by which source deletes reach current."""
    run = JobRun(spark, folder, "lake-full-reload")
    return run_lake(run.lake, _sources(run), "full")


def lake_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """First run: full history loads from the source, then rebuilds of current."""
    run = JobRun(spark, folder, "lake-bootstrap")
    return run_lake(run.lake, _sources(run), "bootstrap")

"""History-layer jobs: full, seed and incremental loads, reruns, round trips and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.context import JobRun
from lakeloom.plans.loads import load_full, load_incremental
from lakeloom.sources.seen_pairs import SeenPairs
from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS, TableSpec

SEED_ROWS = 10


def history_full(spark: SparkSession, folder: str, spec: TableSpec, limit: int | None = None) -> DataFrame:
    """Replace the history layer (which starts as the given history) with the whole source."""
    run = JobRun(spark, folder, f"{spec.name}-history-full")
    history = run.adopt(spec, "history")
    load_full(run.source(spec), history, limit=limit)
    return history.read()


def customer_history_full(spark: SparkSession, folder: str) -> DataFrame:
    return history_full(spark, folder, CUSTOMER)


def address_history_full(spark: SparkSession, folder: str) -> DataFrame:
    return history_full(spark, folder, ADDRESS)


def customeraddress_history_full(spark: SparkSession, folder: str) -> DataFrame:
    return history_full(spark, folder, CUSTOMERADDRESS)


def address_history_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Seed history with ten source rows (the first ten in column order), leaving a backlog for
    the incremental load."""
    return history_full(spark, folder, ADDRESS, limit=SEED_ROWS)


def customeraddress_history_seed(spark: SparkSession, folder: str) -> DataFrame:
    return history_full(spark, folder, CUSTOMERADDRESS, limit=SEED_ROWS)


def history_incremental(spark: SparkSession, folder: str, spec: TableSpec, runs: int = 1, bucketed: bool = False) -> DataFrame:
    """Append the source rows with an unseen (key, version) to the given history, ``runs`` times.
    ``bucketed``: keep history's pairs in a bucketed table."""
    run = JobRun(spark, folder, f"{spec.name}-history-incremental")
    history = run.adopt(spec, "history")
    source = run.source(spec)
    seen = SeenPairs(history, buckets=8) if bucketed else None
    for _ in range(runs):
        load_incremental(source, history, seen)
    return history.read()


def customer_history_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return history_incremental(spark, folder, CUSTOMER)


def address_history_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return history_incremental(spark, folder, ADDRESS)


def customeraddress_history_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return history_incremental(spark, folder, CUSTOMERADDRESS)


def address_history_incremental_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """The incremental address load, which reads history's pairs from a bucketed table instead of shuffling them."""
    return history_incremental(spark, folder, ADDRESS, bucketed=True)


def history_incremental_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental customer loads from one source: the second adds only the rows with a NULL
    key or version, which can never match."""
    return history_incremental(spark, folder, CUSTOMER, runs=2)


def address_history_read(spark: SparkSession, folder: str) -> DataFrame:
    """Write address history as a partitioned layer and read it back with the declared schema."""
    run = JobRun(spark, folder, "address-history-read")
    history = run.lake.history(ADDRESS)
    history.replace(run.given(ADDRESS, "history"))
    return history.read()


def history_compact(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Rewrite history without exact repeated rows; every version and tie stays."""
    run = JobRun(spark, folder, f"{spec.name}-history-compact")
    history = run.adopt(spec, "history")
    base = history.latest_version()
    history.stage(history.read(base).distinct(), "replace", {"job": "compact", "table": spec.name}, base).publish()
    return history.read()


def address_history_compact(spark: SparkSession, folder: str) -> DataFrame:
    return history_compact(spark, folder, ADDRESS)


def customer_history_compact(spark: SparkSession, folder: str) -> DataFrame:
    return history_compact(spark, folder, CUSTOMER)


def customeraddress_history_compact(spark: SparkSession, folder: str) -> DataFrame:
    return history_compact(spark, folder, CUSTOMERADDRESS)

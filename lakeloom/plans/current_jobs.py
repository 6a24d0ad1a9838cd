"""Current-layer jobs: rebuilds, refreshes, direct upserts from the source and round trips."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import MergeConflictError
from lakeloom.operators.merge import MergeMaps
from lakeloom.operators.versions import latest_distinct, settle_ties
from lakeloom.plans.context import JobRun
from lakeloom.plans.loads import merge, rebuild, refresh
from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS, TableSpec

log = logging.getLogger("lakeloom")


def current_rebuild(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Replace the current layer (starting as the given one) with the latest rows of history."""
    run = JobRun(spark, folder, f"{spec.name}-current-rebuild")
    current = run.adopt(spec, "current")
    rebuild(run.given(spec, "history"), current)
    return current.read()


def customer_current_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return current_rebuild(spark, folder, CUSTOMER)


def address_current_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return current_rebuild(spark, folder, ADDRESS)


def customeraddress_current_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return current_rebuild(spark, folder, CUSTOMERADDRESS)


def current_refresh(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Upsert the latest rows of the given history into the given current layer."""
    run = JobRun(spark, folder, f"{spec.name}-current-refresh")
    current = run.adopt(spec, "current")
    refresh(run.given(spec, "history"), current)
    return current.read()


def customer_current_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return current_refresh(spark, folder, CUSTOMER)


def address_current_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return current_refresh(spark, folder, ADDRESS)


def customeraddress_current_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return current_refresh(spark, folder, CUSTOMERADDRESS)


def current_refresh_dedup_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the address current layer; of rows tied at a key's newest version the one with the greatest
    ``rowguid`` counts. If that leaves a tie, the job fails before it writes."""
    run = JobRun(spark, folder, "address-current-refresh-ties")
    current = run.adopt(ADDRESS, "current")
    newest = settle_ties(latest_distinct(run.given(ADDRESS, "history"), ADDRESS.keys, ADDRESS.version), ADDRESS.keys, "rowguid")
    tied = newest.groupBy(*ADDRESS.keys).count().where("count > 1").limit(20).collect()
    if tied:
        raise MergeConflictError(f"rows of {len(tied)} or more addresses share version and rowguid, e.g. {tied[0]['addressid']}", sample=[r.asDict() for r in tied])
    merge(newest, current, job="refresh-ties")
    return current.read()


class RefreshReport(list):
    """Outcome of each run of a repeated refresh: ``(run number, 'ok' or the error text)``."""


def refresh_repeatedly(history: DataFrame, current, runs: int) -> RefreshReport:
    """Refresh ``runs`` times from the same history. The first run must succeed. A later run
    that meets several latest rows for a key it inserted earlier fails, leaves the layer as it
    was, and is recorded in the report and logged as a warning."""
    report = RefreshReport()
    for i in range(1, runs + 1):
        try:
            refresh(history, current)
            report.append((i, "ok"))
        except MergeConflictError as err:
            if i == 1:
                raise
            log.warning("refresh run %d of %s failed and left the layer unchanged: %s", i, current.spec.name, err)
            report.append((i, str(err)))
    return report


def current_refresh_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the address current layer twice from the same history. How each run went is written to
    ``reports/refresh_runs`` of the lake."""
    run = JobRun(spark, folder, "address-current-refresh-rerun")
    current = run.adopt(ADDRESS, "current")
    report = refresh_repeatedly(run.given(ADDRESS, "history"), current, runs=2)
    spark.createDataFrame(list(report), "run int, outcome string").coalesce(1).write.json(f"{run.lake.root}/reports/refresh_runs")
    return current.read()


def upsert_source(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    maps: MergeMaps = MergeMaps(),
    when_matched: bool = True,
    when_not_matched: bool = True,
    job: str = "upsert-source",
) -> DataFrame:
    """Merge the distinct latest rows of the source snapshot straight into current."""
    run = JobRun(spark, folder, f"{spec.name}-{job}")
    current = run.adopt(spec, "current")
    newest = latest_distinct(run.source(spec), spec.keys, spec.version)
    merge(newest, current, maps, when_matched=when_matched, when_not_matched=when_not_matched, job=job)
    return current.read()


def customer_upsert_source(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_source(spark, folder, CUSTOMER)


def customeraddress_upsert_source(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_source(spark, folder, CUSTOMERADDRESS)


def address_update_only(spark: SparkSession, folder: str) -> DataFrame:
    """Update matched addresses from the source's latest rows; insert nothing."""
    return upsert_source(spark, folder, ADDRESS, when_not_matched=False, job="update-only")


def address_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Insert source addresses whose key current lacks; existing rows are never touched."""
    return upsert_source(spark, folder, ADDRESS, when_matched=False, job="insert-only")


# Corrects the text fields of matched addresses but keeps their partition and guid.
ADDRESS_TEXT_UPDATE = MergeMaps(
    update={c: c for c in ("addressline1", "addressline2", "city", "postalcode", "modifieddate")},
    insert=None,
)


def address_upsert_column_map(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_source(spark, folder, ADDRESS, maps=ADDRESS_TEXT_UPDATE, job="upsert-column-map")


def customer_current_read(spark: SparkSession, folder: str) -> DataFrame:
    """Write customer current as a partitioned layer, open it again by path and read it back."""
    run = JobRun(spark, folder, "customer-current-read")
    current = run.lake.current(CUSTOMER)
    current.replace(run.given(CUSTOMER, "current"))
    reopened = run.lake.current(CUSTOMER)
    return reopened.read()

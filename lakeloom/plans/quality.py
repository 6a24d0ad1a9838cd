"""Checks run before and after loads: source validation, quarantine and orphaned links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.columns import any_null
from lakeloom.plans.context import JobRun
from lakeloom.session import checkpoint_dir
from lakeloom.sources.tables import SnapshotFolder, check_schema
from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS, TableSpec


def quarantine_split(source: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split a validated source into (load input, quarantined rows with a ``reason``).

    A row with a NULL key part never matches history and would be appended by every
    incremental load; so would a row with a NULL version. Both are set aside.
    """
    checked = check_schema(source, spec)
    null_key = any_null(*spec.keys)
    bad = null_key | F.col(spec.version).isNull()
    quarantined = checked.where(bad).select(
        *spec.columns, F.when(null_key, "null_key").otherwise("null_version").alias("reason")
    )
    clean = checked.where(~bad)
    return clean, quarantined


def quarantine_schema(spec: TableSpec) -> TableSpec:
    """The quarantine table: the source columns plus ``reason``, written unpartitioned (it is
    small, and a NULL-keyed row has no useful partition)."""
    schema = T.StructType([*spec.schema.fields, T.StructField("reason", T.StringType(), True)])
    return TableSpec(f"{spec.name}_quarantine", spec.keys, spec.version, "", schema)


def source_quarantine(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Validate the source's own schema, write the quarantined rows with their reason and the
    accepted rows as the load input, and return the quarantined rows read back."""
    run = JobRun(spark, folder, f"{spec.name}-quarantine")
    raw = run.snapshots.raw(f"{spec.name}_source")
    accepted, quarantined = quarantine_split(raw, spec)
    store = run.lake.layer(quarantine_schema(spec), "quarantine")
    store.replace(quarantined, {"job": "quarantine", "table": spec.name})
    run.lake.layer(spec, "load_input").replace(accepted, {"job": "quarantine", "table": spec.name})
    return store.read()


def customer_source_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return source_quarantine(spark, folder, CUSTOMER)


def customeraddress_source_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return source_quarantine(spark, folder, CUSTOMERADDRESS)


def customeraddress_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Current links whose customer or address is missing from the current layers.

    The distinct ids are checkpointed first: adaptive execution can then split a customer with very many
    links, which it does only when both inputs of a join come straight from a shuffle.
    """
    checkpoint_dir(spark)
    s = SnapshotFolder(spark, folder)
    links = s.table(CUSTOMERADDRESS, "current")
    customers = s.table(CUSTOMER, "current").select("customerid").where(F.col("customerid").isNotNull()).distinct().checkpoint()
    addresses = s.table(ADDRESS, "current").select("addressid").where(F.col("addressid").isNotNull()).distinct().checkpoint()
    flagged = (
        links.join(customers.withColumn("__has_customer", F.lit(True)), on="customerid", how="left")
        .join(addresses.withColumn("__has_address", F.lit(True)), on="addressid", how="left")
        .select(
            *CUSTOMERADDRESS.columns,
            F.col("__has_customer").isNull().alias("missing_customer"),
            F.col("__has_address").isNull().alias("missing_address"),
        )
    )
    return flagged.where(F.col("missing_customer") | F.col("missing_address"))

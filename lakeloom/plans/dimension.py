"""Consumers of the current layers: the customer-address dimension and summaries of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.columns import age_days, timestamp_utc
from lakeloom.operators.components import connected_components
from lakeloom.plans.context import JobRun
from lakeloom.sources.tables import SnapshotFolder
from lakeloom.spec import (
    ADDRESS,
    ADDRESS_TYPE,
    CUSTOMER,
    CUSTOMERADDRESS,
    SALES_TERRITORY,
    STATE_PROVINCE,
    TableSpec,
)

# Reference time of the age report.
AGE_REFERENCE = (2027, 1, 1)


DIMENSION = TableSpec(
    name="customer_address_dimension",
    keys=("customerid", "addressid"),
    version="",
    partition_by="addresstypeid",
    schema=T.StructType(
        [
            T.StructField(n, t, True)
            for n, t in [
                ("customerid", T.LongType()),
                ("addressid", T.LongType()),
                ("addresstypeid", T.IntegerType()),
                ("address_type", T.StringType()),
                ("accountnumber", T.StringType()),
                ("customertype", T.StringType()),
                ("territoryid", T.IntegerType()),
                ("territory_name", T.StringType()),
                ("addressline1", T.StringType()),
                ("addressline2", T.StringType()),
                ("city", T.StringType()),
                ("stateprovinceid", T.IntegerType()),
                ("state_name", T.StringType()),
                ("postalcode", T.StringType()),
            ]
        ]
    ),
)


def build_dimension(links: DataFrame, customers: DataFrame, addresses: DataFrame, types: DataFrame,
                    states: DataFrame, territories: DataFrame) -> DataFrame:
    """Inner joins of links with customers and addresses, then names from the lookups."""
    c = customers.select("customerid", "accountnumber", "customertype", "territoryid")
    a = addresses.select("addressid", "addressline1", "addressline2", "city", "stateprovinceid", "postalcode")
    t = types.select("addresstypeid", F.col("name").alias("address_type"))
    sp = states.select("stateprovinceid", F.col("name").alias("state_name"))
    st = territories.select("territoryid", F.col("name").alias("territory_name"))
    joined = (
        links.select("customerid", "addressid", "addresstypeid")
        .join(c, on="customerid", how="inner")
        .join(a, on="addressid", how="inner")
        .join(t, on="addresstypeid", how="left")
        .join(sp, on="stateprovinceid", how="left")
        .join(st, on="territoryid", how="left")
    )
    return joined.select(*DIMENSION.columns)


def customer_address_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the denormalised dimension from the three current layers and write it."""
    run = JobRun(spark, folder, "customer-address-dimension")
    s = run.snapshots
    dim = build_dimension(
        s.table(CUSTOMERADDRESS, "current"),
        s.table(CUSTOMER, "current"),
        s.table(ADDRESS, "current"),
        s.lookup("address_type", ADDRESS_TYPE),
        s.lookup("state_province", STATE_PROVINCE),
        s.lookup("sales_territory", SALES_TERRITORY),
    )
    layer = run.lake.layer(DIMENSION, "dimension")
    layer.replace(dim, {"job": "dimension"})
    return layer.read()


def current_addresses_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses and rows per state of the current layer, with the state's name."""
    s = SnapshotFolder(spark, folder)
    counts = s.table(ADDRESS, "current").groupBy("stateprovinceid").agg(
        F.countDistinct("addressid").alias("address_count"), F.count(F.lit(1)).alias("row_count")
    )
    names = s.lookup("state_province", STATE_PROVINCE).select("stateprovinceid", F.col("name").alias("state_name"))
    return counts.join(names, on="stateprovinceid", how="left").select("stateprovinceid", "state_name", "address_count", "row_count")


def current_customers_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct current customers per territory, and how many are stores and individuals.

    Counted in two steps, per (territory, customer) and then per territory, so no distinct
    aggregate has to expand the rows.
    """
    s = SnapshotFolder(spark, folder)
    kind = F.upper(F.trim(F.col("customertype")))
    per_customer = (
        s.table(CUSTOMER, "current")
        .groupBy("territoryid", "customerid")
        .agg(F.max((kind == "S").cast("int")).alias("__s"), F.max((kind == "I").cast("int")).alias("__i"))
    )
    has_id = F.col("customerid").isNotNull()
    counts = per_customer.groupBy("territoryid").agg(
        F.count("customerid").alias("customers"),
        F.count(F.when(has_id & (F.col("__s") == 1), 1)).alias("stores"),
        F.count(F.when(has_id & (F.col("__i") == 1), 1)).alias("individuals"),
    )
    names = s.lookup("sales_territory", SALES_TERRITORY).select("territoryid", F.col("name").alias("territory_name"))
    return counts.join(names, on="territoryid", how="left").select(
        "territoryid", "territory_name", "customers", "stores", "individuals"
    )


def current_age_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median age in days of current customer rows per territory.

    ``percentile_approx`` merges per-task summaries, so a large territory costs no more than a
    small one; its rank error is at most 1/accuracy of the group's rows.
    """
    s = SnapshotFolder(spark, folder)
    ages = s.table(CUSTOMER, "current").where(F.col("modifieddate").isNotNull()).select(
        "territoryid", age_days("modifieddate", timestamp_utc(*AGE_REFERENCE)).alias("age_days")
    )
    return ages.groupBy("territoryid").agg(F.percentile_approx("age_days", 0.5, accuracy).alias("median_age_days"))


def shared_address_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers connected through shared addresses (transitively), with the group's smallest
    customer id and its size."""
    links = SnapshotFolder(spark, folder).table(CUSTOMERADDRESS, "current")
    labels = connected_components(links, "customerid", "addressid", label="group_id")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, on="group_id").select("customerid", "group_id", "group_size")

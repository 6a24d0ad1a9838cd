"""Tables over time, rebuilt from history: monthly customer counts and the dimension with validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.columns import all_not_null, utc_date
from lakeloom.operators.sequence import next_version
from lakeloom.plans.context import JobRun
from lakeloom.plans.dimension import DIMENSION
from lakeloom.plans.reports import history_intervals
from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS, SALES_TERRITORY, TableSpec

# The monthly table starts in February 2019 and ends in November 2026.
FIRST_MONTH = (2019, 2)
MONTHS = 94

TERRITORY_MONTHS = TableSpec(
    name="customers_by_territory_monthly",
    keys=("month", "territoryid"),
    version="",
    partition_by="",
    schema=T.StructType(
        [
            T.StructField("month", T.DateType(), True),
            T.StructField("territoryid", T.IntegerType(), True),
            T.StructField("territory_name", T.StringType(), True),
            T.StructField("customers", T.LongType(), True),
        ]
    ),
)

DIMENSION_HISTORY_COLUMNS = [
    "customerid", "addressid", "addresstypeid", "territoryid", "accountnumber", "customertype",
    "addressline1", "addressline2", "city", "stateprovinceid", "postalcode",
]
DIMENSION_HISTORY = TableSpec(
    name="customer_address_dimension_history",
    keys=("customerid", "addressid"),
    version="valid_from",
    partition_by="addresstypeid",
    schema=T.StructType(
        [DIMENSION.schema[c] for c in DIMENSION_HISTORY_COLUMNS]
        + [T.StructField("valid_from", T.TimestampType(), True), T.StructField("valid_to", T.TimestampType(), True)]
    ),
)


def first_month_from(ts: str) -> Column:
    """The number of the first month that starts at ``ts`` or later (UTC), from 0 to ``MONTHS``."""
    day = utc_date(ts)
    at_start = (F.dayofmonth(day) == 1) & (F.unix_micros(ts) % 86_400_000_000 == 0)
    number = (F.year(day) - FIRST_MONTH[0]) * 12 + F.month(day) - FIRST_MONTH[1] + F.when(at_start, 0).otherwise(1)
    return F.greatest(F.lit(0), F.least(F.lit(MONTHS), number))


def territory_months(history: DataFrame, territories: DataFrame) -> DataFrame:
    """Customers per territory at each month's start.

    A version counts from the first month it is current in until the next version's. Only these
    changes are summed up, per territory and month, so no customer is repeated for every month.
    """
    held = history.where(all_not_null("customerid", "modifieddate")).select("customerid", "modifieddate", "territoryid").distinct()
    following = next_version(held.select("customerid", "modifieddate").distinct(), ["customerid"], "modifieddate")
    spans = held.join(following, ["customerid", "modifieddate"]).select(
        "territoryid", first_month_from("modifieddate").alias("start"), F.coalesce(first_month_from("next_version"), F.lit(MONTHS)).alias("end")
    )
    steps = F.array(F.struct(F.col("start").alias("number"), F.lit(1).alias("step")), F.struct(F.col("end").alias("number"), F.lit(-1).alias("step")))
    changes = spans.where("start < end").select("territoryid", F.inline(steps)).groupBy("territoryid", "number").agg(F.sum("step").alias("step"))
    # A territory has at most one row for each month from here on.
    months = changes.select("territoryid").distinct().select("territoryid", F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1))).alias("number"), F.lit(0).cast("long").alias("step"))
    per_month = changes.unionByName(months).groupBy("territoryid", "number").agg(F.sum("step").alias("step"))
    total = F.sum("step").over(Window.partitionBy("territoryid").orderBy("number"))
    names = territories.select("territoryid", F.col("name").alias("territory_name"))
    return (
        per_month.withColumn("customers", total)
        .where((F.col("number") < MONTHS) & (F.col("customers") > 0))
        .join(names, "territoryid", "left")
        .select(F.add_months(F.make_date(F.lit(FIRST_MONTH[0]), F.lit(FIRST_MONTH[1]), F.lit(1)), F.col("number")).alias("month"), "territoryid", "territory_name", "customers")
    )


def customers_by_territory_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Write how many customers each sales territory had at every month's start."""
    run = JobRun(spark, folder, "customers-by-territory-monthly")
    facts = run.lake.layer(TERRITORY_MONTHS, "facts")
    facts.replace(territory_months(run.given(CUSTOMER, "history"), run.snapshots.lookup("sales_territory", SALES_TERRITORY)))
    return facts.read()


def customer_address_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer-address dimension with the period in which each combination was valid."""
    run = JobRun(spark, folder, "customer-address-dimension-history")

    def valid(spec: TableSpec, side: str) -> DataFrame:
        rows = history_intervals(spark, folder, spec).withColumnsRenamed({"modifieddate": f"{side}_from", "valid_to": f"{side}_to"})
        return rows.drop("rowguid")

    def overlap(a: str, b: str) -> Column:
        before = lambda start, end: F.col(end).isNull() | (F.col(start) < F.col(end))
        return before(f"{a}_from", f"{b}_to") & before(f"{b}_from", f"{a}_to")

    rows = (
        valid(CUSTOMERADDRESS, "link")
        .join(valid(CUSTOMER, "customer"), "customerid")
        .where(overlap("link", "customer"))
        .withColumns({"both_from": F.greatest("link_from", "customer_from"), "both_to": F.least("link_to", "customer_to")})
        .join(valid(ADDRESS, "address"), "addressid")
        .where(overlap("both", "address"))
        .select(*DIMENSION_HISTORY_COLUMNS, F.greatest("both_from", "address_from").alias("valid_from"), F.least("both_to", "address_to").alias("valid_to"))
    )
    dimension = run.lake.layer(DIMENSION_HISTORY, "dimension")
    dimension.replace(rows)
    return dimension.read()

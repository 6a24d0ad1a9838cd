"""Upkeep of the lake: segments that can be removed, and erasure of deleted customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.columns import timestamp_utc
from lakeloom.plans.context import JobRun
from lakeloom.plans.lake import for_each_table
from lakeloom.session import checkpoint_dir
from lakeloom.sources.tables import SnapshotFolder
from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS

# Versions current at this time or published later stay readable.
KEEP_SINCE = (2026, 10, 1)


def history_vacuum(spark: SparkSession, folder: str) -> DataFrame:
    """Stored segments that no version readable since 1 October 2026 references.

    Segments written after the version that was current then are never listed, since a running
    load may still publish them. Nothing is removed.
    """
    s = SnapshotFolder(spark, folder)
    published = s.raw("layer_versions").where("publishedat is not null").select("versionid", "tablename", "publishedat")
    since = published.where(F.col("publishedat") <= timestamp_utc(*KEEP_SINCE)).groupBy("tablename").agg(F.max("publishedat").alias("since"))
    kept = published.join(since, "tablename").where("publishedat >= since").select("versionid")
    needed = s.raw("layer_references").join(kept, "versionid", "left_semi").select("segmentid").distinct()
    old = s.raw("layer_segments").join(since, "tablename").where("writtenat < since")
    return old.join(needed, "segmentid", "left_anti").select("segmentid", "tablename", "bytes")


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Write all six layers without the customers that the source has deleted.

    Their links go too, and the addresses that only they were linked to. A link without a customer id
    keeps no address. The layers are written anew, so none of their files holds an erased row;
    deleting the given ones is left to the operator. Returns the rows removed and left per layer.
    """
    run = JobRun(spark, folder, "customer-erasure")
    checkpoint_dir(spark)
    layers = ("history", "current")
    known, links = (run.given(spec, "history").select(*spec.keys).union(run.given(spec, "current").select(*spec.keys)) for spec in (CUSTOMER, CUSTOMERADDRESS))
    customers = known.where("customerid is not null").distinct().join(run.source(CUSTOMER).select("customerid"), "customerid", "left_anti").checkpoint()
    owners = links.dropna().distinct().join(customers.withColumn("erased", F.lit(True)), "customerid", "left")
    addresses = owners.groupBy("addressid").agg(F.bool_and(F.coalesce("erased", F.lit(False))).alias("unused")).where("unused").select("addressid").checkpoint()
    erased = {CUSTOMER.name: customers, CUSTOMERADDRESS.name: customers, ADDRESS.name: addresses}

    def erase(name, spec):
        counts = []
        for layer in layers:
            given, written = run.given(spec, layer), run.lake.layer(spec, layer)
            gone = erased[name]
            written.replace(given.join(gone, gone.columns, "left_anti"), {"job": "erasure", "table": name})
            left = written.read().count()
            counts.append((name, layer, given.count() - left, left))
        return counts

    rows = [row for counts in for_each_table(erase).values() for row in counts]
    return spark.createDataFrame(rows, "table_name string, layer string, rows_removed long, rows_left long")

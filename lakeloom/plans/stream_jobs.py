"""Streaming jobs over the snapshot tables, each run until the stream's input is used up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.plans.context import JobRun
from lakeloom.session import checkpoint_dir
from lakeloom.sources.fs import FileSystem
from lakeloom.sources.layer import Layer
from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS, TableSpec
from lakeloom.streaming.change_feed import start_change_feed, with_change
from lakeloom.streaming.current_upsert import start_current_upsert
from lakeloom.streaming.history_append import start_history_append
from lakeloom.streaming.hourly import HOURLY_COUNTS, start_hourly_counts


def read_stream(spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """Read a Parquet dataset as a stream of its files. A micro-batch takes all new files, or at most
    ``files_per_batch`` of them.

    A file stream watches a folder; a dataset that is a single file is watched through its
    folder with a filter on its name.
    """
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark, path).is_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _stream(run: JobRun, spec: TableSpec, layer: str) -> DataFrame:
    return read_stream(run.spark, run.snapshots.path(f"{spec.name}_{layer}"), spec)


def history_stream_append(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    run = JobRun(spark, folder, f"{spec.name}-history-stream")
    history = run.adopt(spec, "history")
    query = start_history_append(_stream(run, spec, "source"), history, f"{run.lake.root}/_streams/{spec.name}-append")
    query.awaitTermination()
    return history.read()


def customer_history_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    return history_stream_append(spark, folder, CUSTOMER)


def customeraddress_history_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    return history_stream_append(spark, folder, CUSTOMERADDRESS)


def address_current_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    run = JobRun(spark, folder, "address-current-stream")
    current = run.adopt(ADDRESS, "current")
    query = start_current_upsert(_stream(run, ADDRESS, "history"), current, f"{run.lake.root}/_streams/address-upsert")
    query.awaitTermination()
    return current.read()


def history_changes_stream_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of new address versions from the address history read as a stream."""
    run = JobRun(spark, folder, "history-changes-hourly")
    counts = Layer(spark, f"{run.lake.root}/reports/history_changes_hourly", HOURLY_COUNTS, partition_by=None)
    query = start_hourly_counts(
        _stream(run, ADDRESS, "history"), ADDRESS.version, ADDRESS.name, counts, f"{run.lake.root}/_streams/hourly"
    )
    query.awaitTermination()
    return counts.read()


def customer_changes_stream_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the customer change feed, deletes included, to history and current; both are returned,
    told apart by ``layer``."""
    run = JobRun(spark, folder, "customer-changes-stream")
    checkpoint_dir(spark)
    spec = with_change(CUSTOMER)
    history, current = run.adopt(spec, "history"), run.adopt(spec, "current")
    feed = spec.with_columns(T.StructField("changedat", T.TimestampType()))
    changes = read_stream(spark, run.snapshots.path("customer_changes"), feed)
    start_change_feed(changes, history, current, run.lake.layer(spec, "set_aside"), f"{run.lake.root}/_streams/customer-changes").awaitTermination()
    columns = ["changeid", "operation", *CUSTOMER.columns]
    both = [layer.read().select(F.lit(name).alias("layer"), *columns) for name, layer in (("history", history), ("current", current))]
    return both[0].unionByName(both[1])

"""Hourly counts of new versions from a history stream.

Versions arrive in any order, since history holds back-dated ones by design, so every row counts
whenever it comes. Each batch is counted per hour and added to the stored counts once, which makes
the result the same however the rows are split into files and batches. A watermark, ``delay``
behind the newest hour counted before the batch, only marks which rows came late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeloom.sources.layer import Layer
from lakeloom.spec import TableSpec
from lakeloom.streaming.sinks import committed_entry

HOURLY_COUNTS = TableSpec(
    name="history_changes_hourly",
    keys=("window_start",),
    version="window_end",
    partition_by="",
    schema=T.StructType(
        [
            T.StructField("table_name", T.StringType(), True),
            T.StructField("window_start", T.TimestampType(), True),
            T.StructField("window_end", T.TimestampType(), True),
            T.StructField("new_versions", T.LongType(), True),
            T.StructField("late_versions", T.LongType(), True),
        ]
    ),
)


def hourly_counts(rows: DataFrame, version: str, table_name: str, watermark=None) -> DataFrame:
    """Non-NULL versions per hour of ``version``, and how many of them lie before ``watermark``."""
    late = F.lit(False) if watermark is None else F.col(version) < F.lit(watermark)
    return (
        rows.where(F.col(version).isNotNull())
        .groupBy(F.window(version, "1 hour"))
        .agg(F.count(F.lit(1)).alias("new_versions"), F.count_if(late).alias("late_versions"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "new_versions",
            "late_versions",
        )
    )


class CountsBatch:
    """Adds the counts of a batch to the stored ones, once per batch id."""

    def __init__(self, counts: Layer, checkpoint: str, version: str, table_name: str, delay: str):
        self.counts, self.stream, self.delay = counts, checkpoint, delay
        self.version, self.table_name = version, table_name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if committed_entry(self.counts, self.stream, batch_id) is not None:
            return
        info = {"job": "stream-hourly", "stream": self.stream, "batch": batch_id}
        if not self.counts.exists():
            self.counts.replace(hourly_counts(batch, self.version, self.table_name), info)
            return
        before = self.counts.read()
        watermark = before.agg(F.max("window_end") - F.expr(f"interval {self.delay}")).first()[0]
        both = before.unionByName(hourly_counts(batch, self.version, self.table_name, watermark))
        totals = both.groupBy("table_name", "window_start", "window_end").agg(
            F.sum("new_versions").alias("new_versions"), F.sum("late_versions").alias("late_versions")
        )
        self.counts.replace(totals, info)


def start_hourly_counts(stream: DataFrame, version: str, table_name: str, counts: Layer, checkpoint: str,
                        delay: str = "1 day", trigger: dict | None = None) -> StreamingQuery:
    return (
        stream.select(version)
        .writeStream.foreachBatch(CountsBatch(counts, checkpoint, version, table_name, delay))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )

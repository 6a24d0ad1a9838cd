"""Apply a feed of inserts, updates and deletes to history and current as a stream.

Every change becomes a row of history. The last change of a key, by its number, decides what current
holds, whatever the order and split of the stream: for the keys of a batch it is looked up in history,
so the stream keeps no state of its own. Changes with an unknown operation are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.columns import all_not_null
from lakeloom.operators.versions import latest_distinct
from lakeloom.sources.layer import Layer
from lakeloom.spec import TableSpec
from lakeloom.streaming.sinks import committed_entry, replace_newest

OPERATIONS = ("insert", "update", "delete")


def with_change(spec: TableSpec) -> TableSpec:
    """``spec`` with the number and operation of the change that a row comes from."""
    return spec.with_columns(T.StructField("changeid", T.LongType()), T.StructField("operation", T.StringType()))


class ChangeBatch:
    """Publishes each batch once in every layer, also when it is replayed after a stop."""

    def __init__(self, history: Layer, current: Layer, set_aside: Layer, checkpoint: str):
        self.history, self.current, self.set_aside, self.stream = history.require(), current.require(), set_aside, checkpoint

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        info = {"job": "change-feed", "stream": self.stream, "batch": batch_id}
        keys = list(self.history.spec.keys)
        known = F.coalesce(F.col("operation").isin(*OPERATIONS), F.lit(False))
        if committed_entry(self.set_aside, self.stream, batch_id) is None:
            self.set_aside.append(batch.where(~known), info)
        if committed_entry(self.history, self.stream, batch_id) is None:
            self.history.append(batch.where(known), info)
        if committed_entry(self.current, self.stream, batch_id) is None:
            changed = batch.where(known & all_not_null(*keys, "changeid")).select(*keys).distinct().checkpoint()
            changes = self.history.read().where("operation is not null").join(changed, keys, "left_semi")
            last = latest_distinct(changes, keys, "changeid").where("operation <> 'delete'")
            columns = self.current.spec.columns

            def applied(version: int) -> DataFrame:
                return self.current.read(version).join(changed, keys, "left_anti").select(*columns).unionByName(last.select(*columns))

            replace_newest(self.current, applied, info)


def start_change_feed(stream: DataFrame, history: Layer, current: Layer, set_aside: Layer, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(ChangeBatch(history, current, set_aside, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""Streaming refresh: keep current up to date from the history layer read as a stream.

For every key that has streamed a non-NULL version, current holds its latest streamed rows
(ties kept, exact repeats once); an older streamed version never replaces a newer one, whatever
the order of batches. Keys the stream has not touched keep their starting current rows, and
nothing is deleted.

The latest streamed rows per key are the stream's state. They are kept as a layer inside the
checkpoint folder and merged with each batch. Each batch replaces only the rows of its own keys in the newest
version of current, so what other jobs publish while the stream runs stays; where such a job has
brought a newer version of a key than the stream, that one wins. Both layers publish each batch once
(see :mod:`lakeloom.streaming.sinks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.columns import all_not_null
from lakeloom.operators.versions import latest_distinct
from lakeloom.sources.layer import Layer
from lakeloom.streaming.sinks import committed_entry, replace_newest, stream_baseline


class CurrentUpsertBatch:
    def __init__(self, current: Layer, checkpoint: str):
        self.current = current.require()
        self.stream = checkpoint
        self.state = Layer(current.spark, f"{checkpoint}/latest_rows", current.spec)
        recorded = stream_baseline(self.state, checkpoint)
        self.baseline = recorded if recorded is not None else current.latest_version()

    def _state_before(self, batch_id: int) -> DataFrame | None:
        """The streamed latest rows as they were before ``batch_id`` was merged."""
        own = committed_entry(self.state, self.stream, batch_id)
        version = self.state.latest_version() if own is None else own - 1
        return None if version is None or version < 0 else self.state.read(version)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if committed_entry(self.current, self.stream, batch_id) is not None:
            return
        if batch.isEmpty():
            # Batches without rows (for example those that only move the watermark) publish
            # nothing, so the log does not grow with idle triggers.
            return
        spec = self.current.spec
        info = {"job": "stream-upsert", "table": spec.name, "stream": self.stream, "batch": batch_id,
                "baseline": self.baseline}
        incoming = batch.select(*spec.columns).where(all_not_null(*spec.keys, spec.version))
        previous = self._state_before(batch_id)
        merged_in = incoming if previous is None else previous.unionByName(incoming)
        if committed_entry(self.state, self.stream, batch_id) is None:
            self.state.replace(latest_distinct(merged_in, spec.keys, spec.version), info)
        streamed = self.state.read(committed_entry(self.state, self.stream, batch_id))
        keys, pair = list(spec.keys), [*spec.keys, spec.version]
        touched = incoming.select(*keys).distinct()
        starting = self.current.read(self.baseline).select(*pair)

        def merged(version: int) -> DataFrame:
            now = self.current.read(version)
            # Rows that current has gained since the stream began, from this stream or another job.
            gained = now.join(touched, keys, "left_semi").join(starting, pair, "left_anti").select(*spec.columns)
            newest = latest_distinct(streamed.join(touched, keys, "left_semi").select(*spec.columns).unionByName(gained), keys, spec.version)
            return now.join(touched, keys, "left_anti").select(*spec.columns).unionByName(newest)

        replace_newest(self.current, merged, info)


def start_current_upsert(stream: DataFrame, current: Layer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    writer = (
        stream.select(*current.spec.columns)
        .writeStream.foreachBatch(CurrentUpsertBatch(current, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()

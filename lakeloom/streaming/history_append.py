"""Streaming incremental load: append unseen versions from a change stream to history.

Whatever the order and split of the stream, the history ends up as the starting history plus
the distinct streamed rows whose (key, version) the starting history lacks, plus every streamed
row with a NULL key part or version (which, as in the batch load, can never match). The (key,
version) test runs against the starting history, pinned by version. Exact repeats are dropped within
a batch and against the rows that history has gained since, so the stream keeps no state of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.columns import all_not_null
from lakeloom.operators.versions import new_versions
from lakeloom.sources.layer import Layer
from lakeloom.streaming.sinks import committed_entry, stream_baseline


class HistoryAppendBatch:
    """The ``foreachBatch`` function of the streaming load."""

    def __init__(self, history: Layer, checkpoint: str):
        self.history = history.require()
        self.stream = checkpoint
        recorded = stream_baseline(history, checkpoint)
        self.baseline = recorded if recorded is not None else history.latest_version()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if committed_entry(self.history, self.stream, batch_id) is not None:
            return
        batch = batch.persist()
        try:
            self._append(batch, batch_id)
        finally:
            batch.unpersist()

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            # Batches without rows publish nothing, so the log does not grow with idle triggers.
            return
        spec = self.history.spec
        matchable = all_not_null(*spec.keys, spec.version)
        starting = self.history.read(self.baseline)
        rows = new_versions(batch.where(matchable), starting, spec.keys, spec.version).distinct()
        if self.history.latest_version() != self.baseline:
            pair = [*spec.keys, spec.version]
            rows = rows.subtract(self.history.read().join(rows.select(*pair), pair, "left_semi").select(*spec.columns))
        info = {"job": "stream-append", "table": spec.name, "stream": self.stream, "batch": batch_id,
                "baseline": self.baseline}
        self.history.append(rows.unionByName(batch.where(~matchable)), info)


def start_history_append(stream: DataFrame, history: Layer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming load of ``stream`` (a streaming DataFrame with the spec's columns)."""
    return (
        stream.select(*history.spec.columns)
        .writeStream.foreachBatch(HistoryAppendBatch(history, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )

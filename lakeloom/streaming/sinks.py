"""Exactly-once publication of micro-batches into layers.

Structured Streaming replays a micro-batch after a restart with the same batch id. Each
commit records the stream's checkpoint folder and the batch id in its log entry, so a
replayed batch that was already published is skipped, and one that was not is written in full.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame

from lakeloom.errors import CommitConflictError
from lakeloom.sources.layer import Layer

ATTEMPTS = 5


def replace_newest(layer: Layer, rows_after: Callable[[int], DataFrame], info: dict) -> int:
    """Publish ``rows_after(version)`` of the newest version of ``layer``.

    If another job publishes meanwhile, its version is taken into account by starting again, so
    nothing it wrote is lost."""
    for attempt in range(1, ATTEMPTS + 1):
        base = layer.latest_version()
        try:
            return layer.stage(rows_after(base), "replace", info, base).publish()
        except CommitConflictError:
            if attempt == ATTEMPTS:
                raise


def committed_entry(layer: Layer, stream: str, batch_id: int) -> int | None:
    """The layer version that published ``batch_id`` of ``stream``, if any."""
    if not layer.exists():
        return None
    for version, entry in layer.entries():
        info = entry.get("info", {})
        if info.get("stream") == stream and info.get("batch") == batch_id:
            return version
    return None


def stream_baseline(layer: Layer, stream: str, key: str = "baseline") -> int | None:
    """The layer version a stream started from, as recorded by its first commit."""
    if not layer.exists():
        return None
    for _, entry in layer.entries():
        info = entry.get("info", {})
        if info.get("stream") == stream and key in info:
            return info[key]
    return None

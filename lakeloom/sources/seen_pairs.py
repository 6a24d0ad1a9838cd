"""The (key, version) pairs that a history layer holds, stored so that a nightly load needn't shuffle them.

Comparing a source with all of history normally sends every pair of history over the network each night.
Here the pairs lie in a table that is bucketed by key and version: Spark then only deals the source out
into the same buckets, and reads each bucket of the pairs where it is.

The table is derived from the layer. Each published segment has its pairs in a partition of their own, written once,
and pairs of segments that a version doesn't list are never read. So a load that stops halfway leaves the
table right, and segments that other jobs published are added when the table is next used.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.versions import seen_versions
from lakeloom.sources.layer import Layer


class SeenPairs:
    """``buckets`` is fixed when the table is first written: about one for each core that compares them."""

    def __init__(self, history: Layer, buckets: int = 64):
        self.history, self.buckets = history, buckets
        self.root = f"{history.root}_pairs"
        spec, types = history.spec, {f.name: f.dataType.simpleString() for f in history.spec.schema.fields}
        self.columns = spec.key_and_version
        self.table = "seen_pairs_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        declared = ", ".join(f"{c} {types[c]}" for c in self.columns)
        history.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({declared}, load STRING) USING parquet PARTITIONED BY (load) "
            f"CLUSTERED BY ({', '.join(self.columns)}) INTO {buckets} BUCKETS LOCATION '{self.root}/loads'"
        )

    def _load_of(self, path: str) -> str:
        """The partition with a segment's pairs; they are written if there is none yet."""
        fs = self.history.fs
        note = f"{self.root}/segments/{hashlib.sha256(path.encode()).hexdigest()}"
        if not fs.exists(note):
            load = uuid.uuid4().hex
            segment = [s for s in self.history.segments() if s.path == path]
            pairs = seen_versions(self.history._read_segments(segment), self.history.spec.keys, self.history.spec.version)
            dealt = pairs.repartition(self.buckets, *self.columns).withColumn("load", F.lit(load))
            dealt.write.insertInto(self.table)
            # Only complete pairs are noted. Another writer's, noted first, are as good.
            fs.mkdirs(f"{self.root}/segments")
            fs.create_exclusive(note, load)
        return fs.read_text(note)

    def read(self, version: int | None = None) -> DataFrame:
        """The pairs of a published version of history; a pair may be repeated."""
        loads = [self._load_of(s.path) for s in self.history.segments(version)]
        self.history.spark.sql(f"MSCK REPAIR TABLE {self.table}")
        return self.history.spark.table(self.table).where(F.col("load").isin(loads)).select(*self.columns)

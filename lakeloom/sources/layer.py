"""Layers: partitioned Parquet tables published atomically through a commit log.

A layer lives in one folder::

    <root>/_log/00000001.json                 one entry per published version
    <root>/segment=<id>/<partition>=<value>/  immutable Parquet written by one job

A job first writes its rows into a new segment folder, which no reader looks at, and then
publishes them by adding one log entry. An ``append`` entry adds segments to the layer, a
``replace`` entry makes its segments the whole layer. Readers fold the log, so they see the
layer as of one entry: the old rows or the new ones, never a partly written mix. A job that
stops before its entry is written leaves only an unlisted segment behind, and a rerun starts
from the last published version. Existing segments are never rewritten, so appends leave
earlier files untouched and old versions stay readable by number.

A layer can also adopt an existing Parquet dataset in place (an ``external`` segment), which
lets the lake start from tables that were loaded before it existed, without copying them.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeloom.errors import CommitConflictError, LayerMissingError
from lakeloom.session import job_description
from lakeloom.sources.fs import FileSystem
from lakeloom.spec import TableSpec

LOG_DIR = "_log"


@dataclass
class Segment:
    path: str
    kind: str = "managed"

    def to_json(self) -> dict:
        return {"path": self.path, "kind": self.kind}


@dataclass
class PendingCommit:
    """Rows written to a segment that no log entry lists yet."""

    layer: "Layer"
    op: str
    segments: list[Segment]
    info: dict = field(default_factory=dict)
    base_version: int | None = None
    counts: dict[str, int] = field(default_factory=dict)
    """The ``rows`` written and further counts asked for, taken by the tasks that wrote them."""

    def rows(self) -> DataFrame:
        """The layer's rows as they will be once this commit is published."""
        kept = self.layer.segments(self.base_version) if self.op == "append" else []
        return self.layer._read_segments(kept + self.segments)

    def written(self) -> DataFrame:
        """The rows that this commit has written."""
        return self.layer._read_segments(self.segments)

    def publish(self) -> int:
        return self.layer.commit(self.op, self.segments, self.info, expect_base=self.base_version)


class Layer:
    """One table of the lake (history or current), bound to a root folder and a spec."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, partition_by: str | None = ""):
        self.spark = spark
        self.spec = spec
        self.fs = FileSystem(spark, root)
        self.root = self.fs.qualify(root)
        # "" means the spec's partition column; None writes the layer unpartitioned.
        self.partition_by = spec.partition_by if partition_by == "" else partition_by
        self._entries: dict[int, dict] = {}

    # ----------------------------------------------------------------- log
    def _log_path(self, version: int) -> str:
        return f"{self.root}/{LOG_DIR}/{version:08d}.json"

    def versions(self) -> list[int]:
        names = self.fs.list_names(f"{self.root}/{LOG_DIR}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith("."))

    def entries(self, version: int | None = None) -> list[tuple[int, dict]]:
        """Published log entries up to ``version``. Entries never change once written, so each
        is read from storage only once per ``Layer`` object; only the listing is repeated."""
        out = []
        for v in self.versions():
            if version is not None and v > version:
                break
            if v not in self._entries:
                self._entries[v] = json.loads(self.fs.read_text(self._log_path(v)))
            out.append((v, self._entries[v]))
        return out

    def exists(self) -> bool:
        return bool(self.versions())

    def require(self) -> "Layer":
        if not self.exists():
            raise LayerMissingError(f"layer {self.root} has never been published")
        return self

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def segments(self, version: int | None = None) -> list[Segment]:
        segs: list[Segment] = []
        for _, entry in self.entries(version):
            listed = [Segment(s["path"], s.get("kind", "managed")) for s in entry["segments"]]
            segs = listed if entry["op"] == "replace" else segs + listed
        return segs

    def commit(
        self, op: str, segments: list[Segment], info: dict | None = None, expect_base: int | None = None
    ) -> int:
        """Publish ``segments``. With ``expect_base``, fail if another version was published
        after the one the job read (optimistic concurrency)."""
        if op not in ("append", "replace"):
            raise ValueError(f"unknown commit operation {op!r}")
        self.fs.mkdirs(f"{self.root}/{LOG_DIR}")
        last = self.latest_version()
        if expect_base is not None and last != expect_base:
            raise CommitConflictError(
                f"layer {self.root}: read at version {expect_base}, but version {last} is now published"
            )
        version = 0 if last is None else last + 1
        entry = {
            "op": op,
            "segments": [s.to_json() for s in segments],
            "info": info or {},
            "committed_at": time.time(),
        }
        if not self.fs.create_exclusive(self._log_path(version), json.dumps(entry, sort_keys=True)):
            raise CommitConflictError(f"layer {self.root}: version {version} was published by another writer")
        return version

    # ---------------------------------------------------------------- read
    def read(self, version: int | None = None) -> DataFrame:
        """The layer's rows as of ``version`` (default: the newest), in declared column order."""
        segs = self.require().segments(version)
        return self._read_segments(segs)

    def _read_segments(self, segs: list[Segment]) -> DataFrame:
        spec = self.spec
        frames = []
        managed = [s.path for s in segs if s.kind == "managed"]
        if managed:
            reader = self.spark.read.schema(spec.schema).option("basePath", self.root)
            frames.append(reader.parquet(*managed).select(*spec.columns))
        for s in segs:
            if s.kind == "external":
                frames.append(self.spark.read.schema(spec.schema).parquet(s.path).select(*spec.columns))
        if not frames:
            return self.spark.createDataFrame([], spec.schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # --------------------------------------------------------------- write
    def write_segment(self, df: DataFrame, arranged: bool = False, observed: Observation | None = None, counts: dict[str, Column] | None = None) -> Segment:
        """Write ``df`` into a new, unpublished segment folder. ``arranged``: its tasks hold the rows as
        the files should. ``observed`` receives the number of ``rows`` and how many of them meet each condition
        of ``counts``, which may use further columns."""
        seg_id = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:10]}"
        path = f"{self.root}/segment={seg_id}"
        writer = rows = df
        if self.partition_by and not arranged:
            # Group each partition value's rows into few tasks so that every output folder gets
            # a few large files; adaptive execution still splits a value that is too big.
            writer = rows.hint("rebalance", self.partition_by)
        if observed is not None:
            # Counted after the last shuffle: there a task that is run again counts once.
            wanted = [F.count_if(condition).alias(name) for name, condition in (counts or {}).items()]
            writer = writer.observe(observed, F.count(F.lit(1)).alias("rows"), *wanted)
        writer = writer.select(*self.spec.columns)
        # Spark's default commit protocol is kept: a task's files reach the segment in one
        # rename of its attempt folder, so a task that dies while committing is retried without
        # leaving half of its files behind (which would double rows).
        w = writer.write.mode("errorifexists")
        if self.partition_by:
            w = w.partitionBy(self.partition_by)
        try:
            w.parquet(path)
        except Exception:
            # The folder was created by this call and is listed nowhere; do not leave it behind.
            if self.fs.exists(path):
                self.fs.delete_own(path)
            raise
        return Segment(path)

    def stage(
        self, df: DataFrame, op: str, info: dict | None = None, base_version: int | None = None, counts: dict[str, Column] | None = None
    ) -> PendingCommit:
        info = dict(info or {})
        with job_description(self.spark, f"{info.get('job', op)} {self.spec.name}: write {self.root}"):
            observed = Observation()
            segment = self.write_segment(df, observed=observed, counts=counts)
        return PendingCommit(self, op, [segment], info, base_version, observed.get)

    def replace(self, df: DataFrame, info: dict | None = None) -> int:
        return self.stage(df, "replace", info).publish()

    def append(self, df: DataFrame, info: dict | None = None) -> int:
        return self.stage(df, "append", info).publish()

    def adopt(self, path: str, info: dict | None = None) -> int:
        """Make an existing Parquet dataset the layer's content, in place and without copying."""
        return self.commit("replace", [Segment(self.fs.qualify(path), "external")], info)


class Lake:
    """The two layers of every table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def history(self, spec: TableSpec) -> Layer:
        return Layer(self.spark, f"{self.root}/history/{spec.name}", spec)

    def current(self, spec: TableSpec) -> Layer:
        return Layer(self.spark, f"{self.root}/current/{spec.name}", spec)

    def layer(self, spec: TableSpec, name: str) -> Layer:
        if name == "history":
            return self.history(spec)
        if name == "current":
            return self.current(spec)
        return Layer(self.spark, f"{self.root}/{name}/{spec.name}", spec)

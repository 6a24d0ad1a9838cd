"""What one job run works with: the snapshot folder it reads and a fresh lake it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.session import new_work_dir
from lakeloom.sources.layer import Lake, Layer
from lakeloom.sources.tables import SnapshotFolder, check_schema
from lakeloom.spec import TableSpec


class JobRun:
    """Reads ``<table>_<layer>.parquet`` from ``folder``; writes layers under a new folder in
    the session's shared checkpoint folder, so that concurrent runs never share files."""

    def __init__(self, spark: SparkSession, folder: str, label: str, lake_root: str | None = None):
        self.spark = spark
        self.snapshots = SnapshotFolder(spark, folder)
        self.lake = Lake(spark, lake_root or new_work_dir(spark, label))
        self._checked: set[str] = set()

    def source(self, spec: TableSpec) -> DataFrame:
        """The source snapshot, read with the declared schema after its own schema has been
        checked once per run (a changed operational table fails the load instead of loading
        NULLs for a missing column)."""
        if spec.name not in self._checked:
            check_schema(self.snapshots.raw(f"{spec.name}_source"), spec)
            self._checked.add(spec.name)
        return self.snapshots.table(spec, "source")

    def given(self, spec: TableSpec, layer: str) -> DataFrame:
        return self.snapshots.table(spec, layer)

    def adopt(self, spec: TableSpec, layer: str) -> Layer:
        """The lake's ``layer`` of ``spec``, starting from the given table of that layer."""
        target = self.lake.layer(spec, layer)
        target.adopt(self.snapshots.path(f"{spec.name}_{layer}"), {"job": "adopt", "table": spec.name})
        return target

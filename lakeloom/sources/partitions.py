"""Rewrite some partitions of a layer and leave the files of all others where they are.

A published version lists the folders that a layer consists of. Usually those are whole segments, but the
folder of one partition within a segment does as well. A partial rewrite therefore lists the untouched
partition folders again, beside the segment that holds the new files.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import LakeError
from lakeloom.sources.layer import Layer, PendingCommit, Segment

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def folder_value(name: str) -> str | None:
    """The partition value that a folder such as ``territoryid=3`` stands for."""
    value = unquote(name.split("=", 1)[1])
    return None if value == NULL_FOLDER else value


def partition_folders(layer: Layer, version: int | None = None) -> list[tuple[str | None, str]]:
    """Partition value and path of every partition folder of a published version."""
    found = []
    for segment in layer.segments(version):
        if segment.kind != "managed" or not layer.partition_by:
            raise LakeError(f"{segment.path} isn't stored by partition")
        name = segment.path.rstrip("/").rsplit("/", 1)[1]
        if name.startswith(f"{layer.partition_by}="):
            found.append((folder_value(name), segment.path))
        else:
            names = [n for n in layer.fs.list_names(segment.path) if n.startswith(f"{layer.partition_by}=")]
            found += [(folder_value(n), f"{segment.path}/{n}") for n in names]
    return found


def in_partitions(rows: DataFrame, column: str, values: list) -> DataFrame:
    """The rows of some partitions. Spark prunes the scan to their folders."""
    known = [v for v in values if v is not None]
    chosen = F.col(column).isin(known) if known else F.lit(False)
    return rows.where(chosen | F.col(column).isNull() if None in values else chosen)


def partition_files(layer: Layer, version: int | None = None) -> DataFrame:
    """For each partition of a layer its ``files``, their ``bytes`` and ``row_count``. Only the ends of the
    files are read, which hold their row numbers."""
    paths = [path for _, path in partition_folders(layer, version)]
    column = layer.partition_by
    if not paths:
        return layer.spark.createDataFrame([], layer.spec.schema).groupBy(column).agg(*[F.lit(0).cast("long").alias(c) for c in ("files", "bytes", "row_count")])
    rows = layer.spark.read.schema(layer.spec.schema).option("basePath", layer.root).parquet(*paths)
    files = rows.groupBy(column, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("n"))
    return files.groupBy(column).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"), F.sum("n").alias("row_count"))


def stage_partitions(layer: Layer, rows: DataFrame, values: list, info: dict, base: int | None, arranged: bool = False) -> PendingCommit:
    """Write ``rows`` as the new content of the partitions ``values`` of version ``base``.

    Nothing is visible before the result is published. ``arranged``: write the rows as Spark holds them,
    one file for each task and partition.
    """
    gone = {None if v is None else str(v) for v in values}
    kept = [Segment(path) for value, path in partition_folders(layer, base) if value not in gone]
    segment = layer.write_segment(rows, arranged)
    return PendingCommit(layer, "replace", [*kept, segment], info, base)

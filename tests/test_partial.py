"""Partial rewrites: other partitions keep their files, and rows are those of the whole-layer jobs."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from lakeloom.errors import MergeConflictError
from lakeloom.plans.loads import load_incremental, refresh
from lakeloom.plans.partial import address_history_compact_partitions, compact_partitions, delta_run, stage_delta_refresh, store_by_year
from lakeloom.plans import partial
from lakeloom.sources.layer import Lake, Layer
from lakeloom.sources.partitions import partition_files
from lakeloom.sources.tables import SnapshotFolder
from lakeloom.spec import ADDRESS, TABLES
from tests.conftest import data_root, spark_rows
from tests.rows import KV, as_set, frame


def files_of(layer: Layer) -> dict:
    """The data files of each partition, with the times they were written."""
    found = collections.defaultdict(set)
    rows = layer.spark.read.schema(layer.spec.schema).option("basePath", layer.root).parquet(*[s.path for s in layer.segments()])
    for r in rows.select(layer.partition_by, "_metadata.file_path", "_metadata.file_modification_time").distinct().collect():
        found[r[0]].add(r[1:])
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compaction_rewrites_crowded_partitions_only(spark, tmp_path, folder):
    given = SnapshotFolder(spark, os.path.join(data_root(), folder)).table(ADDRESS, "history")
    layer = Layer(spark, str(tmp_path), ADDRESS)
    store_by_year(given, layer)
    years = collections.defaultdict(set)
    for state, year in given.select(ADDRESS.partition_by, F.year("modifieddate")).distinct().collect():
        years[state].add(year)
    before = files_of(layer)
    assert {state: len(files) for state, files in before.items()} == {state: len(found) for state, found in years.items()}
    threshold = sorted(map(len, years.values()))[len(years) // 2]
    report = {r[0]: tuple(r[1:]) for r in compact_partitions(layer, threshold).collect()}
    after = files_of(layer)
    counts = collections.Counter(r[0] for r in given.select(ADDRESS.partition_by).collect())
    for state, files in before.items():
        crowded = len(files) > threshold
        assert report[state] == (len(files), crowded, len(after[state]), counts[state])
        assert len(after[state]) <= threshold and (after[state] == files) != crowded
    assert len(report) == len(before) and any(r[1] for r in report.values())
    assert collections.Counter(spark_rows(layer.read())) == collections.Counter(spark_rows(given))


def test_compaction_job(spark, odd):
    rows = address_history_compact_partitions(spark, odd).collect()
    assert all(r["rewritten"] == (r["files_before"] > 8) and 1 <= r["files_after"] <= 8 for r in rows)
    assert sum(r["row_count"] for r in rows) == SnapshotFolder(spark, odd).table(ADDRESS, "history").count()


def test_large_partitions_get_several_files(spark, tmp_path, monkeypatch):
    layer = Layer(spark, str(tmp_path), KV)
    for part in range(5):
        layer.append(frame(spark, [(1, v, "x", 1) for v in range(part * 100, part * 100 + 100)] + [(part, 0, "y", None)]))
    monkeypatch.setattr(partial, "FILE_BYTES", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert {(r["g"], r["files_before"], r["row_count"]) for r in compact_partitions(layer, 3).collect()} == {(1, 5, 500), (None, 5, 5)}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["g"]: r["files"] for r in partition_files(layer).collect()}[1] in (2, 3)


def two_lakes(spark, tmp_path, current, history):
    lakes = []
    for name in ("whole", "partial"):
        layers = [Layer(spark, str(tmp_path / name / part), KV) for part in ("history", "current")]
        layers[0].replace(frame(spark, history))
        layers[1].replace(frame(spark, current))
        lakes.append(layers)
    return lakes


def test_delta_refresh_equals_a_full_one(spark, tmp_path):
    history = [(k, 1, "old", k % 4) for k in range(1, 20)] + [(30, 5, "tie a", 0), (30, 5, "tie b", 0), (None, 1, "no key", 1)]
    current = [r for r in history if r[0] not in (7, 30)] + [(99, 1, "only here", None), (8, 1, "old", 0)]
    source = frame(spark, [(1, 2, "moved", 2), (2, 0, "back-dated", 2), (8, 2, "twice in current", 0), (7, 2, "new", 3), (40, 1, "first", 9), (40, 1, "tie", None), (5, None, "no version", 1), (None, 3, "no key", 1)])
    (whole_history, whole), (part_history, part) = two_lakes(spark, tmp_path, current, history)
    load_incremental(source, whole_history)
    refresh(whole_history.read().where("k <> 30"), whole)
    base = part_history.latest_version()
    load_incremental(source, part_history)
    appended = part_history.read().exceptAll(part_history.read(base))
    commit, changes = stage_delta_refresh(appended, part_history.read(), part)
    assert as_set(part.read()) == as_set(frame(spark, current))
    commit.publish()
    assert as_set(part.read()) == as_set(whole.read())
    assert {tuple(r) for r in changes.collect()} == {(0, 2, 2), (1, 0, 1), (2, 1, 0), (3, 1, 0), (9, 1, 0), (None, 1, 0)}


def test_delta_refresh_leaves_other_partitions_alone(spark, tmp_path):
    rows = [(k, 1, "old", k % 4) for k in range(20)]
    _, (history, current) = two_lakes(spark, tmp_path, rows, rows)
    before = files_of(current)
    same, _ = stage_delta_refresh(frame(spark, [(5, 1, "old", 1)]), history.read(), current)
    assert same is None
    commit, _ = stage_delta_refresh(frame(spark, [(4, 2, "new", 0)]), history.read().union(frame(spark, [(4, 2, "new", 0)])), current)
    commit.publish()
    after = files_of(current)
    assert {g for g in before if before[g] == after[g]} == {1, 2, 3}
    assert (4, 2, "new", 0) in as_set(current.read()) and current.read().count() == 20


def test_delta_run_fails_before_writing(spark, tmp_path, odd):
    snapshots = SnapshotFolder(spark, odd)
    lake = Lake(spark, str(tmp_path))
    for spec in TABLES.values():
        lake.history(spec).adopt(snapshots.path(f"{spec.name}_history"))
        lake.current(spec).replace(snapshots.table(spec, "current"))
    row = lake.current(ADDRESS).read().where("addressid is not null").limit(1).withColumn("modifieddate", F.timestamp_seconds(F.lit(4_000_000_000)))
    twice = row.union(row.withColumn("city", F.lit("elsewhere"))).select(*ADDRESS.columns)
    sources = {name: snapshots.table(spec, "source").limit(0) for name, spec in TABLES.items()} | {"address": twice}
    with pytest.raises(MergeConflictError):
        delta_run(lake, sources)
    assert all(layer.latest_version() == 0 for spec in TABLES.values() for layer in (lake.history(spec), lake.current(spec)))

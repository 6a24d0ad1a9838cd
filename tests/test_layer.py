"""Publishing layers: staged rows stay invisible, versions stay readable, types round-trip."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from lakeloom.errors import CommitConflictError
from lakeloom.plans.current_jobs import refresh_repeatedly
from lakeloom.sources.fs import FileSystem
from lakeloom.sources.layer import Layer
from lakeloom.spec import CUSTOMER
from tests.rows import KV, as_set, frame


def fresh(spark, spec=KV):
    return Layer(spark, tempfile.mkdtemp(prefix="run-") + "/layer", spec)


def test_staged_rows_are_invisible_until_published(spark):
    layer = fresh(spark)
    layer.replace(frame(spark, [(1, 1, "a")]))
    pending = layer.stage(frame(spark, [(2, 1, "b")]), "append", base_version=layer.latest_version())
    assert as_set(layer.read()) == [(1, 1, "a", 0)]
    pending.publish()
    assert as_set(layer.read()) == [(1, 1, "a", 0), (2, 1, "b", 0)]


def test_old_versions_stay_readable(spark):
    layer = fresh(spark)
    v0 = layer.replace(frame(spark, [(1, 1, "a")]))
    layer.replace(frame(spark, [(2, 1, "b")]))
    assert as_set(layer.read(v0)) == [(1, 1, "a", 0)]
    assert as_set(layer.read()) == [(2, 1, "b", 0)]


def test_concurrent_publish_is_refused(spark):
    layer = fresh(spark)
    base = layer.replace(frame(spark, [(1, 1, "a")]))
    first = layer.stage(frame(spark, [(2, 1, "b")]), "append", base_version=base)
    second = layer.stage(frame(spark, [(3, 1, "c")]), "append", base_version=base)
    first.publish()
    with pytest.raises(CommitConflictError):
        second.publish()
    assert as_set(layer.read()) == [(1, 1, "a", 0), (2, 1, "b", 0)]


def test_null_partition_and_declared_types_round_trip(spark):
    layer = fresh(spark)
    layer.replace(frame(spark, [(1, 1, "007", None), (2, 2, " x ", 5)]))
    df = layer.read()
    assert df.columns == ["k", "v", "p", "g"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "int", "string", "int"]
    assert as_set(df) == [(1, 1, "007", None), (2, 2, " x ", 5)]


def test_empty_layer_reads_with_declared_schema(spark):
    layer = fresh(spark, CUSTOMER)
    layer.replace(spark.createDataFrame([], CUSTOMER.schema))
    df = layer.read()
    assert df.count() == 0 and df.schema == CUSTOMER.schema


def test_adopted_dataset_is_read_in_place(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/given"
    frame(spark, [(1, 1, "a", 3)]).write.parquet(path)
    layer = fresh(spark)
    layer.adopt(path)
    layer.append(frame(spark, [(2, 1, "b", 4)]))
    assert as_set(layer.read()) == [(1, 1, "a", 3), (2, 1, "b", 4)]


def test_interleaved_writers_publish_one_entry(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    target = str(tmp_path / "00000001.json")
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda k: fs.create_exclusive(target, f"writer {k}"), range(8)))
    assert sum(won) == 1
    assert fs.read_text(target) == f"writer {won.index(True)}"
    assert [n for n in fs.list_names(str(tmp_path)) if n.endswith(".tmp")] == []


def test_a_load_that_fails_while_writing_can_be_run_again(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), KV)
    layer.replace(frame(spark, [(1, 1, "a")]))
    rows = frame(spark, [(k, 1, "b") for k in range(2, 40)]).repartition(8)
    broken = rows.withColumn("p", F.when(F.col("k") == 30, F.raise_error(F.lit("stopped"))).otherwise(F.col("p")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        layer.append(broken)
    assert layer.read().count() == 1
    layer.append(rows)
    assert layer.read().count() == 39


def test_second_refresh_reports_ambiguous_keys(spark, tmp_path):
    current = Layer(spark, str(tmp_path), KV)
    current.replace(frame(spark, [(1, 1, "a")]))
    report = refresh_repeatedly(frame(spark, [(2, 1, "b"), (2, 1, "c")]), current, runs=2)
    assert report[0] == (1, "ok") and report[1][0] == 2 and "several source rows" in report[1][1]
    assert current.read().count() == 3

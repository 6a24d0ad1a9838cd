"""Streaming loads over several micro-batches, with repeats across batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeloom.plans.loads import refresh
from lakeloom.plans.stream_jobs import read_stream
from lakeloom.sources.layer import Layer
from lakeloom.sources.tables import read_table
from lakeloom.spec import ADDRESS
from lakeloom.streaming.current_upsert import CurrentUpsertBatch, start_current_upsert
from lakeloom.streaming.history_append import start_history_append
from lakeloom.streaming.hourly import HOURLY_COUNTS, start_hourly_counts
from tests.rows import KV, as_set, frame


def _drop_file(spark, folder, i, rows):
    frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))


def _stream(spark, folder):
    return spark.readStream.schema(KV.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_history_append_across_batches_and_restart(spark):
    work = tempfile.mkdtemp(prefix="run-")
    inbox = os.path.join(work, "inbox")
    history = Layer(spark, os.path.join(work, "history"), KV)
    history.replace(frame(spark, [(1, 1, "a")]))
    checkpoint = os.path.join(work, "checkpoint")
    _drop_file(spark, inbox, 0, [(1, 1, "changed"), (2, 1, "b"), (2, 1, "b"), (None, 1, "n")])
    start_history_append(_stream(spark, inbox), history, checkpoint).awaitTermination()
    _drop_file(spark, inbox, 1, [(2, 1, "b"), (2, 1, "other"), (None, 1, "n"), (3, None, "m")])
    start_history_append(_stream(spark, inbox), history, checkpoint).awaitTermination()
    got = as_set(history.read())
    assert got == sorted(
        [(1, 1, "a", 0), (2, 1, "b", 0), (2, 1, "other", 0), (None, 1, "n", 0), (None, 1, "n", 0), (3, None, "m", 0)],
        key=repr,
    )


def test_current_upsert_never_lets_an_older_version_win(spark):
    work = tempfile.mkdtemp(prefix="run-")
    inbox = os.path.join(work, "inbox")
    current = Layer(spark, os.path.join(work, "current"), KV)
    current.replace(frame(spark, [(1, 9, "stale"), (5, 1, "untouched")]))
    checkpoint = os.path.join(work, "checkpoint")
    _drop_file(spark, inbox, 0, [(1, 3, "new"), (2, 2, "b")])
    _drop_file(spark, inbox, 1, [(1, 2, "older"), (2, 2, "tie"), (2, 2, "b")])
    start_current_upsert(_stream(spark, inbox), current, checkpoint).awaitTermination()
    assert as_set(current.read()) == [(1, 3, "new", 0), (2, 2, "b", 0), (2, 2, "tie", 0), (5, 1, "untouched", 0)]
    _drop_file(spark, inbox, 2, [(2, 4, "newest")])
    start_current_upsert(_stream(spark, inbox), current, checkpoint).awaitTermination()
    assert as_set(current.read()) == [(1, 3, "new", 0), (2, 4, "newest", 0), (5, 1, "untouched", 0)]


def test_current_upsert_keeps_what_other_jobs_publish(spark, tmp_path, monkeypatch):
    current = Layer(spark, str(tmp_path / "current"), KV)
    current.replace(frame(spark, [(1, 9, "stale"), (5, 1, "old"), (6, 1, "old")]))
    batches = CurrentUpsertBatch(current, str(tmp_path / "checkpoint"))
    batches(frame(spark, [(1, 3, "streamed"), (2, 2, "streamed")]), 0)
    refresh(frame(spark, [(5, 2, "refreshed"), (2, 7, "refreshed"), (8, 1, "refreshed")]), current)
    read = current.read

    def read_while_another_job_publishes(version=None):
        rows = read(version)
        if version == current.latest_version() == 2:
            refresh(frame(spark, [(6, 2, "at the same time")]), Layer(spark, current.root, KV))
        return rows

    monkeypatch.setattr(current, "read", read_while_another_job_publishes)
    batches(frame(spark, [(2, 4, "older"), (1, 4, "streamed")]), 1)
    assert as_set(read()) == [(1, 4, "streamed", 0), (2, 7, "refreshed", 0), (5, 2, "refreshed", 0), (6, 2, "at the same time", 0), (8, 1, "refreshed", 0)]


def test_hourly_counts(spark):
    work = tempfile.mkdtemp(prefix="run-")
    inbox = os.path.join(work, "inbox")
    rows = spark.createDataFrame(
        [(1, "2024-01-01 10:05:00"), (2, "2024-01-01 10:55:00"), (3, "2024-01-01 11:00:00"), (4, None)],
        "k long, ts string",
    ).selectExpr("k", "to_timestamp(ts) AS ts")
    rows.coalesce(1).write.parquet(os.path.join(inbox, "b0"))
    counts = Layer(spark, os.path.join(work, "counts"), HOURLY_COUNTS, partition_by=None)
    stream = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(inbox)
    start_hourly_counts(stream, "ts", "t", counts, os.path.join(work, "checkpoint")).awaitTermination()
    got = sorted((r.window_start.hour, r.new_versions) for r in counts.read().collect())
    assert got == [(10, 2), (11, 1)]


@pytest.mark.parametrize("files", [1, 4])
def test_hourly_counts_hold_every_version_however_files_are_split(spark, sf_small, files):
    work = tempfile.mkdtemp(prefix="run-")
    rows = read_table(spark, f"{sf_small}/address_history.parquet", ADDRESS)
    rows.orderBy(F.xxhash64("addressid", "modifieddate")).repartition(files).write.parquet(f"{work}/inbox")
    counts = Layer(spark, f"{work}/counts", HOURLY_COUNTS, partition_by=None)
    stream = read_stream(spark, f"{work}/inbox", ADDRESS, files_per_batch=1)
    start_hourly_counts(stream, "modifieddate", "address", counts, f"{work}/checkpoint").awaitTermination()
    assert len(counts.versions()) == files
    got = {r["window_start"]: r["new_versions"] for r in counts.read().collect()}
    hours = rows.where("modifieddate is not null").groupBy(F.date_trunc("hour", "modifieddate").alias("h")).count()
    assert got == {r["h"]: r["count"] for r in hours.collect()}
    late = counts.read().agg(F.sum("late_versions")).first()[0]
    assert (late > 0) == (files > 1)


def test_layer_rewrites_do_not_follow_the_number_of_files(spark):
    work = tempfile.mkdtemp(prefix="run-")
    current = Layer(spark, f"{work}/current", KV)
    current.replace(frame(spark, [(1, 1, "a")]))
    frame(spark, [(k, 2, "b") for k in range(12)]).repartition(6).write.parquet(f"{work}/inbox")
    start_current_upsert(read_stream(spark, f"{work}/inbox", KV), current, f"{work}/checkpoint").awaitTermination()
    assert len(current.versions()) == 2
    assert current.read().count() == 12


def test_current_upsert_batch_replayed_after_a_crash_between_its_two_commits(spark):
    work = tempfile.mkdtemp(prefix="run-")
    current = Layer(spark, os.path.join(work, "current"), KV)
    current.replace(frame(spark, [(1, 1, "old"), (9, 1, "untouched")]))
    checkpoint = os.path.join(work, "checkpoint")
    CurrentUpsertBatch(current, checkpoint)(frame(spark, [(1, 5, "b0")]), 0)

    crashing = CurrentUpsertBatch(current, checkpoint)
    real_stage = crashing.current.stage

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after the state was published")

    crashing.current.stage = stop
    try:
        crashing(frame(spark, [(1, 7, "b1"), (2, 1, "new")]), 1)
    except RuntimeError:
        pass
    crashing.current.stage = real_stage
    assert as_set(current.read()) == [(1, 5, "b0", 0), (9, 1, "untouched", 0)]

    restarted = CurrentUpsertBatch(Layer(spark, os.path.join(work, "current"), KV), checkpoint)
    restarted(frame(spark, [(1, 7, "b1"), (2, 1, "new")]), 1)
    restarted(frame(spark, [(1, 7, "b1"), (2, 1, "new")]), 1)
    assert as_set(restarted.current.read()) == [(1, 7, "b1", 0), (2, 1, "new", 0), (9, 1, "untouched", 0)]

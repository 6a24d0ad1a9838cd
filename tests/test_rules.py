"""The load and merge rules on hand-written rows."""

from __future__ import annotations

import tempfile

import pytest

from lakeloom.errors import LayerMissingError, MergeConflictError
from lakeloom.operators.merge import MergeMaps, check_no_conflicts, upsert
from lakeloom.operators.versions import latest, new_versions
from lakeloom.plans.loads import load_full, load_incremental, merge, rebuild, refresh
from lakeloom.sources.layer import Layer
from tests.rows import KV, as_set, frame


def layer(spark, name="t"):
    return Layer(spark, tempfile.mkdtemp(prefix="run-") + f"/{name}", KV)


def test_full_load_replaces_everything_including_missing_partitions(spark):
    h = layer(spark)
    load_full(frame(spark, [(1, 1, "a", 10)]), h)
    load_full(frame(spark, [(2, 1, "b", 20)]), h)
    assert as_set(h.read()) == [(2, 1, "b", 20)]


def test_backdated_version_is_new(spark):
    h = layer(spark)
    load_full(frame(spark, [(1, 5, "a")]), h)
    load_incremental(frame(spark, [(1, 3, "b")]), h)
    assert as_set(h.read()) == [(1, 3, "b", 0), (1, 5, "a", 0)]


def test_same_version_edit_is_missed(spark):
    h = layer(spark)
    load_full(frame(spark, [(1, 5, "a")]), h)
    load_incremental(frame(spark, [(1, 5, "b")]), h)
    assert as_set(h.read()) == [(1, 5, "a", 0)]


def test_rerun_appends_only_unmatchable_rows(spark):
    rows = [(1, None, "a"), (None, 1, "b"), (2, 1, "c")]
    h = layer(spark)
    load_full(frame(spark, rows), h)
    load_incremental(frame(spark, rows), h)
    got = as_set(h.read())
    assert got.count((1, None, "a", 0)) == 2 and got.count((None, 1, "b", 0)) == 2 and got.count((2, 1, "c", 0)) == 1


def test_source_duplicates_all_appended(spark):
    h = layer(spark)
    load_full(frame(spark, [(2, 1, "c")]), h)
    load_incremental(frame(spark, [(1, 1, "a"), (1, 1, "a")]), h)
    assert as_set(h.read()).count((1, 1, "a", 0)) == 2


def test_latest_keeps_ties_and_drops_nulls(spark):
    got = as_set(latest(frame(spark, [(1, 5, "a"), (1, 5, "b"), (1, 4, "c")]), ["k"], "v"))
    assert got == [(1, 5, "a", 0), (1, 5, "b", 0)]
    got = as_set(latest(frame(spark, [(1, None, "a"), (None, 1, "b"), (2, None, "c"), (2, 3, "d")]), ["k"], "v"))
    assert got == [(2, 3, "d", 0)]


def test_latest_is_highest_version_not_last_loaded(spark):
    h = layer(spark)
    load_full(frame(spark, [(1, 5, "a")]), h)
    load_incremental(frame(spark, [(1, 3, "b")]), h)
    assert as_set(latest(h.read(), ["k"], "v")) == [(1, 5, "a", 0)]


def test_matched_row_is_overwritten_even_by_older_or_null(spark):
    t, s = frame(spark, [(1, 5, "a")]), frame(spark, [(1, 3, None)])
    check_no_conflicts(t, s, ["k"])
    assert as_set(upsert(t, s, ["k"])) == [(1, 3, None, 0)]


def test_refresh_moves_rows_between_partitions(spark):
    c = layer(spark, "current")
    load_full(frame(spark, [(1, 1, "a", 10)]), c)
    refresh(frame(spark, [(1, 2, "a", 20)]), c)
    assert as_set(c.read()) == [(1, 2, "a", 20)]
    assert not [s for s in c.fs.list_names(c.segments()[0].path) if s == "g=10"]


def test_several_source_rows_for_one_target_row_fail_before_writing(spark):
    c = layer(spark, "current")
    load_full(frame(spark, [(1, 1, "a")]), c)
    version = c.latest_version()
    with pytest.raises(MergeConflictError):
        merge(frame(spark, [(1, 2, "b"), (1, 2, "c")]), c)
    assert c.latest_version() == version
    assert as_set(c.read()) == [(1, 1, "a", 0)]


def test_unmatched_duplicate_source_rows_are_all_inserted(spark):
    t = frame(spark, [])
    got = as_set(upsert(t, frame(spark, [(1, 2, "b"), (1, 2, "c")]), ["k"]))
    assert got == [(1, 2, "b", 0), (1, 2, "c", 0)]


def test_duplicate_target_rows_are_all_updated(spark):
    got = as_set(upsert(frame(spark, [(1, 1, "a"), (1, 1, "b")]), frame(spark, [(1, 2, "c")]), ["k"]))
    assert got == [(1, 2, "c", 0), (1, 2, "c", 0)]


def test_deletes_do_not_propagate(spark):
    got = as_set(upsert(frame(spark, [(1, 1, "a"), (2, 1, "b")]), frame(spark, [(1, 2, "c")]), ["k"]))
    assert got == [(1, 2, "c", 0), (2, 1, "b", 0)]


def test_incremental_jobs_need_their_target(spark):
    with pytest.raises(LayerMissingError):
        load_incremental(frame(spark, [(1, 1, "a")]), layer(spark))
    with pytest.raises(LayerMissingError):
        refresh(frame(spark, [(1, 1, "a")]), layer(spark, "current"))


def test_refresh_keeps_keys_history_lost_but_rebuild_drops_them(spark):
    c1, c2 = layer(spark, "c1"), layer(spark, "c2")
    current = frame(spark, [(1, 1, "a"), (2, 1, "b")])
    load_full(current, c1)
    load_full(current, c2)
    history = frame(spark, [(1, 1, "a")])
    refresh(history, c1)
    rebuild(history, c2)
    assert as_set(c1.read()) == [(1, 1, "a", 0), (2, 1, "b", 0)]
    assert as_set(c2.read()) == [(1, 1, "a", 0)]


def test_null_keys_never_match_in_change_detection(spark):
    src = frame(spark, [(None, 1, "x"), (1, None, "y"), (1, 1, "z")])
    hist = frame(spark, [(None, 1, "x"), (1, None, "y"), (1, 1, "q")])
    assert as_set(new_versions(src, hist, ["k"], "v")) == [(1, None, "y", 0), (None, 1, "x", 0)]


def test_column_maps(spark):
    t, s = frame(spark, [(1, 1, "a", 10)]), frame(spark, [(1, 2, "b", 20), (2, 2, "c", 30)])
    maps = MergeMaps(update={"v": "v", "p": "p"}, insert={"k": "k", "v": "v"})
    assert as_set(upsert(t, s, ["k"], maps)) == [(1, 2, "b", 10), (2, 2, None, None)]


def test_update_only_and_insert_only(spark):
    t, s = frame(spark, [(1, 1, "a")]), frame(spark, [(1, 2, "b"), (2, 2, "c")])
    assert as_set(upsert(t, s, ["k"], when_not_matched=False)) == [(1, 2, "b", 0)]
    assert as_set(upsert(t, s, ["k"], when_matched=False)) == [(1, 1, "a", 0), (2, 2, "c", 0)]


def test_quarantine_checks_schema_and_sets_rows_aside(spark):
    from lakeloom.errors import SchemaMismatchError
    from lakeloom.plans.quality import quarantine_split

    rows = frame(spark, [(1, 1, "a"), (None, 1, "b"), (2, None, "c"), (None, None, "d")])
    accepted, quarantined = quarantine_split(rows, KV)
    assert as_set(accepted) == [(1, 1, "a", 0)]
    assert sorted((r.p, r.reason) for r in quarantined.collect()) == [
        ("b", "null_key"), ("c", "null_version"), ("d", "null_key")
    ]
    with pytest.raises(SchemaMismatchError):
        quarantine_split(rows.withColumn("v", rows["v"].cast("string")), KV)
    with pytest.raises(SchemaMismatchError):
        quarantine_split(rows.drop("p"), KV)


def test_nightly_run_fails_before_writing_anything(spark, odd):
    from lakeloom.plans.context import JobRun
    from lakeloom.plans.lake import incremental_run
    from lakeloom.spec import TABLES

    run = JobRun(spark, odd, "nightly-check")
    for spec in TABLES.values():
        run.adopt(spec, "history")
        run.adopt(spec, "current")
    with pytest.raises(MergeConflictError):
        incremental_run(run.lake, {name: run.source(spec) for name, spec in TABLES.items()})
    for spec in TABLES.values():
        assert run.lake.history(spec).latest_version() == 0
        assert run.lake.current(spec).latest_version() == 0

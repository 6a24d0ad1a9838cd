"""Properties of the loads on generated tables."""

from __future__ import annotations

import collections
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeloom.errors import MergeConflictError
from lakeloom.operators.merge import check_no_conflicts, upsert
from lakeloom.operators.versions import latest
from lakeloom.plans.loads import load_full, load_incremental, rebuild, refresh
from lakeloom.sources.layer import Layer
from tests.rows import KV, frame

maybe_int = st.one_of(st.none(), st.integers(0, 4))
rows_with_nulls = st.lists(st.tuples(maybe_int, maybe_int, st.sampled_from(["a", "b", None]), st.integers(0, 2)), max_size=12)
clean_rows = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.sampled_from(["a", "b"]), st.integers(0, 2)), max_size=12)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def layer(spark):
    return Layer(spark, tempfile.mkdtemp(prefix="run-") + "/t", KV)


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(history=rows_with_nulls, source=rows_with_nulls)
def test_second_incremental_load_adds_only_rows_with_nulls(spark, history, source):
    h = layer(spark)
    load_full(frame(spark, history), h)
    load_incremental(frame(spark, source), h)
    once = bag(h.read())
    load_incremental(frame(spark, source), h)
    nulls = collections.Counter(r for r in source if r[0] is None or r[1] is None)
    assert bag(h.read()) == once + nulls


@SETTINGS
@given(source=clean_rows)
def test_seed_then_catch_up_equals_full_load(spark, source):
    unique = list({(k, v): (k, v, p, g) for k, v, p, g in source}.values())
    seeded, full = layer(spark), layer(spark)
    load_full(frame(spark, unique), seeded, limit=3)
    load_incremental(frame(spark, unique), seeded)
    load_full(frame(spark, unique), full)
    assert bag(seeded.read()) == bag(full.read())


@SETTINGS
@given(first=clean_rows, later=clean_rows)
def test_refresh_after_appends_equals_rebuild_without_ties(spark, first, later):
    # Keep one row per (key, version) so that no key has tied latest rows.
    first = list({(k, v): (k, v, p, g) for k, v, p, g in first}.values())
    later = [r for r in {(k, v): (k, v, p, g) for k, v, p, g in later}.values() if (r[0], r[1]) not in {(a, b) for a, b, _, _ in first}]
    h = layer(spark)
    load_full(frame(spark, first), h)
    refreshed, rebuilt = layer(spark), layer(spark)
    rebuild(h.read(), refreshed)
    load_incremental(frame(spark, later), h)
    refresh(h.read(), refreshed)
    rebuild(h.read(), rebuilt)
    assert bag(refreshed.read()) == bag(rebuilt.read()) == bag(latest(h.read(), ["k"], "v"))


def _merge_by_hand(target, source):
    """Merge semantics written out row by row; None when a target row matches several rows."""
    by_key = collections.defaultdict(list)
    for row in source:
        if row[0] is not None:
            by_key[row[0]].append(row)
    target_keys = {row[0] for row in target if row[0] is not None}
    if any(len(by_key[k]) > 1 for k in target_keys):
        return None
    out = [by_key[t[0]][0] if t[0] is not None and by_key.get(t[0]) else t for t in target]
    out += [s for s in source if s[0] is None or s[0] not in target_keys]
    return collections.Counter(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows_with_nulls, source=rows_with_nulls)
def test_upsert_matches_a_merge_written_by_hand(spark, target, source):
    t, s = frame(spark, target), frame(spark, source)
    expected = _merge_by_hand(target, source)
    if expected is None:
        with pytest.raises(MergeConflictError):
            check_no_conflicts(t, s, ["k"])
        return
    check_no_conflicts(t, s, ["k"])
    assert bag(upsert(t, s, ["k"])) == expected

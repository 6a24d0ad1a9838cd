"""Operators checked against brute-force versions on small inputs, including a hot key."""

from __future__ import annotations

import random

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.operators.compare import multiset_counts, without_equal_row
from lakeloom.operators.components import connected_components
from lakeloom.operators.sequence import next_version
from lakeloom.sources.extract import key_range_predicates
from tests.rows import frame


def test_next_version_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    pairs = {(1, v) for v in range(400)}  # one key holding most of the pairs
    pairs |= {(rng.randint(2, 60), rng.randint(0, 50)) for _ in range(300)}
    df = spark.createDataFrame(sorted(pairs), "k int, v int").repartition(5)
    got = {(r.k, r.v): r.next_version for r in next_version(df, ["k"], "v").collect()}
    expect = {}
    for k, v in pairs:
        later = [w for kk, w in pairs if kk == k and w > v]
        expect[(k, v)] = min(later) if later else None
    assert got == expect


def test_next_version_composite_key(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 9), (1, 2, 7), (2, 1, 1)], "a int, b int, v int")
    got = sorted(tuple(r) for r in next_version(df, ["a", "b"], "v").collect())
    assert got == [(1, 1, 5, 9), (1, 1, 9, None), (1, 2, 7, None), (2, 1, 1, None)]


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_right = {}
    for left, right in edges:
        find(left)
        by_right.setdefault(right, []).append(left)
    for members in by_right.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(11, a) for a in range(0, 40)]  # a reseller linked to many addresses
    edges += [(rng.randint(1, 200), rng.randint(0, 300)) for _ in range(250)]
    edges += [(c, 1000 + c) for c in range(300, 320)]  # a long chain of shared addresses
    edges += [(c + 1, 1000 + c) for c in range(300, 320)]
    df = spark.createDataFrame(edges, "c long, a long")
    got = {r.c: r.component for r in connected_components(df, "c", "a").collect()}
    assert got == _components_brute(edges)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-150, 150), max_size=11), st.lists(st.one_of(st.none(), st.integers(-200, 200)), max_size=40))
def test_key_ranges_cover_every_value_once(starts, values):
    preds = key_range_predicates("x", starts)
    con = duckdb.connect()
    con.execute("CREATE TABLE t (x INTEGER)")
    for v in values:
        con.execute("INSERT INTO t VALUES (?)", [v])
    counts = [con.sql(f"SELECT count(*) FROM t WHERE {p}").fetchall()[0][0] for p in preds]
    assert sum(counts) == len(values)


def test_multiset_counts_and_rows_without_equal(spark):
    left = frame(spark, [(1, 1, None), (1, 1, None), (2, 1, "a")])
    right = frame(spark, [(1, 1, None), (2, 1, "b")])
    counts = {tuple(r)[:4]: (r.left_rows, r.right_rows) for r in multiset_counts(left, right).collect()}
    assert counts == {(1, 1, None, 0): (2, 1), (2, 1, "a", 0): (1, 0), (2, 1, "b", 0): (0, 1)}
    rows = sorted(tuple(r) for r in without_equal_row(left, right).collect())
    assert rows == [(2, 1, "a", 0)]


def test_approx_distinct_is_within_five_percent(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 50_000).alias("k"))
    est = df.agg(F.approx_count_distinct("k", 0.01)).first()[0]
    assert abs(est - 50_000) <= 0.05 * 50_000


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 40)), min_size=1, max_size=60))
def test_connected_components_property(spark, edges):
    df = spark.createDataFrame(edges, "c long, a long")
    got = {r.c: r.component for r in connected_components(df, "c", "a").collect()}
    assert got == _components_brute(edges)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 200)), min_size=1, max_size=120))
def test_next_version_property(spark, pairs):
    df = spark.createDataFrame(sorted(pairs), "k int, v int").repartition(4)
    got = {(r.k, r.v): r.next_version for r in next_version(df, ["k"], "v").collect()}
    for (k, v), nxt in got.items():
        later = [w for kk, w in pairs if kk == k and w > v]
        assert nxt == (min(later) if later else None)
    assert set(got) == set(pairs)

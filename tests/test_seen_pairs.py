"""The bucketed pairs of history: equal loads, and no shuffle of history."""

from __future__ import annotations

from lakeloom.operators.versions import new_versions
from lakeloom.plans.loads import load_incremental
from lakeloom.sources.layer import Layer
from lakeloom.sources.seen_pairs import SeenPairs
from tests.rows import KV, as_set, frame
from tests.test_plans import plan_text


def test_loads_equal_those_without_pairs(spark, tmp_path):
    plain, bucketed = (Layer(spark, str(tmp_path / name), KV) for name in ("plain", "bucketed"))
    loads = [[(1, 1, "a"), (2, None, "b"), (None, 1, "c")], [(1, 1, "edited"), (1, 2, "a"), (2, None, "b"), (None, 1, "c")], [(1, 2, "a"), (3, 1, "d"), (3, 1, "d")]]
    for layer in (plain, bucketed):
        layer.replace(frame(spark, [(1, 0, "first"), (3, 0, "first")]))
    for rows in loads:
        load_incremental(frame(spark, rows), plain)
        # A new object each night, as in a new session.
        load_incremental(frame(spark, rows), bucketed, SeenPairs(bucketed, buckets=4))
    assert as_set(bucketed.read()) == as_set(plain.read())


def test_pairs_of_unpublished_rows_do_not_count(spark, tmp_path):
    history = Layer(spark, str(tmp_path / "h"), KV)
    history.replace(frame(spark, [(1, 1, "a")]))
    history.stage(frame(spark, [(2, 1, "b")]), "append")
    assert {tuple(r) for r in SeenPairs(history, 4).read().collect()} == {(1, 1)}
    base = history.latest_version()
    history.replace(frame(spark, [(3, 1, "c")]))
    assert {tuple(r) for r in SeenPairs(history, 4).read().collect()} == {(3, 1)}
    assert {tuple(r) for r in SeenPairs(history, 4).read(base).collect()} == {(1, 1)}


def test_history_is_not_shuffled(spark, tmp_path):
    history = Layer(spark, str(tmp_path / "h"), KV)
    history.replace(frame(spark, [(k, 1, "a") for k in range(50)]))
    history.append(frame(spark, [(k, 2, "a") for k in range(50)]))
    pairs = SeenPairs(history, 4).read()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        physical = plan_text(new_versions(frame(spark, [(1, 3, "b")]), pairs, KV.keys, KV.version))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    source_side, history_side = physical.split("SortMergeJoin")[1].split("LocalTableScan" if "LocalTableScan" in physical else "Scan ExistingRDD")
    assert "Exchange" in source_side and "Exchange" not in history_side and "Bucketed: true" in history_side

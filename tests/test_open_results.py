"""Jobs whose exact output is open: seeds, estimates, the first run and the command line."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from lakeloom.cli import main
from lakeloom.errors import MergeConflictError
from lakeloom.sources.layer import Layer
from lakeloom.operators.versions import settle_ties
from lakeloom.plans import dimension, history_jobs, lake, misc_jobs, reports, stream_jobs
from lakeloom.plans.context import JobRun
from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS, TABLES
from lakeloom.sources.tables import SnapshotFolder
from lakeloom.streaming.change_feed import ChangeBatch, with_change
from tests.conftest import spark_rows


def test_seed_is_a_sub_multiset_of_the_source(spark, odd):
    for fn, spec in [(history_jobs.address_history_seed, ADDRESS), (history_jobs.customeraddress_history_seed, CUSTOMERADDRESS)]:
        seed = collections.Counter(spark_rows(fn(spark, odd)))
        source = collections.Counter(spark_rows(SnapshotFolder(spark, odd).table(spec, "source")))
        assert sum(seed.values()) == 10
        assert not seed - source


def test_distinct_key_estimates_within_five_percent(spark, odd):
    est = {r.table_name: r.distinct_keys for r in reports.history_distinct_keys_approx(spark, odd).collect()}
    s = SnapshotFolder(spark, odd)
    for name, spec in [("customer", CUSTOMER), ("address", ADDRESS), ("customeraddress", CUSTOMERADDRESS)]:
        exact = s.table(spec, "history").where(F.col(spec.keys[0]).isNotNull()).select(*spec.keys).dropna().distinct().count()
        assert abs(est[name] - exact) <= 0.05 * exact


def test_median_age_rank_within_one_percent(spark, odd):
    result = {r.territoryid: r.median_age_days for r in dimension.current_age_quantiles_approx(spark, odd).collect()}
    cur = SnapshotFolder(spark, odd).raw("customer_current").where("modifieddate IS NOT NULL")
    ages = cur.selectExpr(
        "territoryid", "(unix_micros(timestamp_seconds(1798761600)) - unix_micros(modifieddate)) / 86400000000.0 AS a"
    ).collect()
    groups = collections.defaultdict(list)
    for r in ages:
        groups[r.territoryid].append(r.a)
    for territory, values in groups.items():
        values.sort()
        n = len(values)
        median = result[territory]
        below = sum(1 for v in values if v < median - 1e-9)
        at_or_below = sum(1 for v in values if v <= median + 1e-9)
        target = n / 2
        assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1


@pytest.mark.parametrize("seed", [None, {"address": 10, "customer": 3, "customeraddress": 10}])
def test_first_run_loads_the_whole_source(spark, odd, seed):
    run = JobRun(spark, odd, "first-run")
    lake.run_lake(run.lake, {name: run.source(spec) for name, spec in TABLES.items()}, "bootstrap", seed)
    for spec in TABLES.values():
        source, history = run.source(spec), run.lake.history(spec).read()
        assert source.exceptAll(history).count() == history.exceptAll(source).count() == 0


def test_entry_point_runs_each_mode(spark, sf_small, tmp_path):
    root = str(tmp_path)
    src = f"{sf_small}/address_source.parquet"
    main(["--table", "address", "--mode", "seed", "--source", src, "--history", f"{root}/h"], spark=spark)
    main(["--table", "address", "--mode", "incremental", "--source", src, "--history", f"{root}/h"], spark=spark)
    out = main(["--table", "address", "--mode", "rebuild", "--history", f"{root}/h", "--current", f"{root}/c"], spark=spark)
    assert out == {"table": "address", "mode": "rebuild", "layer": "current", "version": 0}
    try:
        out = main(["--table", "address", "--mode", "refresh", "--history", f"{root}/h", "--current", f"{root}/c"], spark=spark)
        assert out["version"] == 1
    except MergeConflictError:
        # Keys tied at their newest version were inserted twice by the rebuild; refreshing
        # them again is ambiguous, and the layer must stay as the rebuild left it.
        assert Layer(spark, f"{root}/c", ADDRESS).latest_version() == 0
    assert misc_jobs.lake_entry_dispatch(spark, sf_small).count() > 0
    whole = main(["--table", "all", "--mode", "full", "--snapshots", sf_small, "--lake", f"{root}/lake"], spark=spark)
    source_rows = SnapshotFolder(spark, sf_small).table(ADDRESS, "source").count()
    assert whole["rows"]["address_history"] == source_rows


def test_nightly_report_adds_up(spark, sf_small):
    run = lake._given_lake(spark, sf_small, "report")
    before = {(r.table_name, r.layer): r.row_count for r in lake.layer_counts(run.lake).collect()}
    report = {(r.table_name, r.layer): r for r in lake.incremental_run_report(run.lake, lake._sources(run)).collect()}
    after = {(r.table_name, r.layer): r.row_count for r in lake.layer_counts(run.lake).collect()}
    assert set(report) == set(after) and len(report) == 6
    for (name, layer), row in report.items():
        spec, grown = TABLES[name], after[name, layer] - before[name, layer]
        assert row.version == run.lake.layer(spec, layer).latest_version()
        if layer == "history":
            assert (row.rows_appended, row.rows_updated, row.rows_inserted) == (grown, 0, 0) and grown > 0
        else:
            newest = run.lake.history(spec).read().dropna(subset=[*spec.keys, spec.version]).select(*spec.keys)
            matched = SnapshotFolder(spark, sf_small).table(spec, "current").join(newest, list(spec.keys), "left_semi").count()
            assert (row.rows_appended, row.rows_updated, row.rows_inserted) == (0, matched, grown)


def test_changes_in_several_batches_and_orders(spark, sf_small, tmp_path):
    """Four files in reverse order give what one gives, also if a batch is replayed."""
    run = JobRun(spark, sf_small, "changes")
    spec = with_change(CUSTOMER)
    layers = [run.adopt(spec, "history"), run.adopt(spec, "current"), run.lake.layer(spec, "set_aside")]
    batches = run.snapshots.raw("customer_changes").withColumn("part", F.col("changeid") % 4)
    apply = ChangeBatch(*layers, str(tmp_path))
    for k in (3, 2, 2, 1, 0):
        apply(batches.where(F.col("part") == k), 3 - k)
    expected = stream_jobs.customer_changes_stream_apply(spark, sf_small)
    for name, layer in zip(("history", "current"), layers):
        want = expected.where(F.col("layer") == name).select(*spec.columns)
        assert collections.Counter(spark_rows(layer.read())) == collections.Counter(spark_rows(want))


def test_tie_break_compares_unsigned_bytes(spark):
    rows = spark.createDataFrame([(1, b"\x7f", "a"), (1, b"\x80", "b"), (2, None, "c"), (2, b"", "d"), (3, None, "e")], "id int, guid binary, name string")
    assert sorted(r.name for r in settle_ties(rows, ["id"], "guid").collect()) == ["b", "d", "e"]

"""Plan shape: built-in operators only, pruned and filtered scans, no cartesian products."""

from __future__ import annotations

from lakeloom.operators.merge import upsert
from lakeloom.operators.versions import latest, new_versions
from lakeloom.plans import current_jobs, dimension, reports
from lakeloom.sources.tables import SnapshotFolder
from lakeloom.spec import ADDRESS, CUSTOMER
from tests.rows import frame


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_detection_reads_only_key_and_version_of_history(spark, sf_small):
    s = SnapshotFolder(spark, sf_small)
    df = new_versions(s.table(ADDRESS, "source"), s.table(ADDRESS, "history"), ADDRESS.keys, ADDRESS.version)
    physical = plan_text(df)
    scans = [line for line in physical.splitlines() if "FileScan parquet" in line]
    history_scan = [line for line in scans if "address_history" in line][0]
    assert "ReadSchema: struct<addressid:bigint,modifieddate:timestamp>" in history_scan
    assert "PushedFilters: [IsNotNull(addressid), IsNotNull(modifieddate)]" in history_scan


def test_as_of_filter_reaches_the_scan(spark, sf_small):
    physical = plan_text(reports.customer_as_of(spark, sf_small))
    assert "LessThanOrEqual(modifieddate" in physical


def test_no_python_and_no_cartesian_product(spark, sf_small):
    frames = [
        latest(SnapshotFolder(spark, sf_small).table(CUSTOMER, "history"), CUSTOMER.keys, CUSTOMER.version),
        reports.customer_source_diff(spark, sf_small),
        reports.customer_refresh_plan(spark, sf_small),
        reports.address_current_drift(spark, sf_small),
        dimension.current_customers_by_territory(spark, sf_small),
        current_jobs.customer_upsert_source(spark, sf_small),
    ]
    for df in frames:
        physical = plan_text(df)
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
            assert banned not in physical, (banned, physical)


def test_latest_joins_on_key_and_version(spark, sf_small):
    df = latest(SnapshotFolder(spark, sf_small).table(ADDRESS, "history"), ADDRESS.keys, ADDRESS.version)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in optimized and "Window" not in optimized


def _without_broadcast(spark, build):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return plan_text(build())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_latest_shuffles_on_key_and_version_so_a_hot_key_spreads(spark, sf_small):
    history = SnapshotFolder(spark, sf_small).table(ADDRESS, "history")
    physical = _without_broadcast(spark, lambda: latest(history, ADDRESS.keys, ADDRESS.version))
    exchanges = [line for line in physical.splitlines() if "Exchange hashpartitioning" in line]
    assert any("addressid" in e and "modifieddate" in e for e in exchanges)


def test_upsert_uses_no_full_outer_join(spark, sf_small):
    from lakeloom.operators.merge import upsert

    s = SnapshotFolder(spark, sf_small)
    physical = _without_broadcast(
        spark,
        lambda: upsert(s.table(ADDRESS, "current"), latest(s.table(ADDRESS, "history"), ADDRESS.keys, ADDRESS.version), ADDRESS.keys),
    )
    assert "FullOuter" not in physical and "LeftOuter" in physical and "LeftAnti" in physical


def test_a_key_with_very_many_new_rows_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 60_000, 1, 8).selectExpr("cast(if(id % 2 = 0, -1, id) as int) k", "cast(id as int) v", "cast(id as string) p", "0 g")
        merged = upsert(frame(spark, [(k, 0, "x") for k in range(200)]), rows, ["k"], when_matched=False)
        merged.collect()
        assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

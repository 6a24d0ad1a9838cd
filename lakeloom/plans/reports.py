"""Read-only views of the layers: change sets, latest rows, diffs, intervals, moves, plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.columns import all_not_null, any_null, timestamp_utc, utc_date
from lakeloom.operators.compare import multiset_counts, without_equal_row
from lakeloom.operators.sequence import next_version
from lakeloom.operators.versions import as_of, known_versions, latest, max_versions, new_versions
from lakeloom.sources.tables import SnapshotFolder
from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS, TABLES, TableSpec

# The point in time of the as-of views.
AS_OF = (2025, 1, 1)


def _snap(spark: SparkSession, folder: str) -> SnapshotFolder:
    return SnapshotFolder(spark, folder)


# ------------------------------------------------------------------ change sets and versions
def new_versions_of(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    s = _snap(spark, folder)
    return new_versions(s.table(spec, "source"), s.table(spec, "history"), spec.keys, spec.version)


def customer_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    return new_versions_of(spark, folder, CUSTOMER)


def address_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    return new_versions_of(spark, folder, ADDRESS)


def customeraddress_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    return new_versions_of(spark, folder, CUSTOMERADDRESS)


def max_version_of(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return max_versions(_snap(spark, folder).table(spec, "history"), spec.keys, spec.version)


def customer_max_version(spark: SparkSession, folder: str) -> DataFrame:
    return max_version_of(spark, folder, CUSTOMER)


def customeraddress_max_version(spark: SparkSession, folder: str) -> DataFrame:
    return max_version_of(spark, folder, CUSTOMERADDRESS)


def latest_of(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return latest(_snap(spark, folder).table(spec, "history"), spec.keys, spec.version)


def customer_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_of(spark, folder, CUSTOMER)


def address_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_of(spark, folder, ADDRESS)


def customeraddress_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_of(spark, folder, CUSTOMERADDRESS)


def as_of_view(spark: SparkSession, folder: str, spec: TableSpec, at=AS_OF) -> DataFrame:
    return as_of(_snap(spark, folder).table(spec, "history"), spec.keys, spec.version, timestamp_utc(*at))


def customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return as_of_view(spark, folder, CUSTOMER)


def customeraddress_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return as_of_view(spark, folder, CUSTOMERADDRESS)


def address_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return as_of_view(spark, folder, ADDRESS)


# ---------------------------------------------------------------------- source against history
def same_versions(history: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of history whose (key, version) is among ``rows``: all that a comparison needs."""
    pair = [*spec.keys, spec.version]
    return history.join(rows.select(*pair).distinct(), pair, "left_semi").select(*spec.columns)


def source_diff(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Per key: new, deleted, unknown, newer, older, unchanged or same_version_edit."""
    s = _snap(spark, folder)
    src, hist = s.table(spec, "source"), s.table(spec, "history")
    keys, v = list(spec.keys), spec.version
    s_keys = src.where(all_not_null(*keys)).groupBy(*keys).agg(F.max(v).alias("__smax")).withColumn("__in_s", F.lit(True))
    h_keys = hist.where(all_not_null(*keys)).groupBy(*keys).agg(F.max(v).alias("__hmax")).withColumn("__in_h", F.lit(True))
    newest = latest(src, keys, v)
    edited = without_equal_row(newest, same_versions(hist, newest, spec)).select(*keys).distinct().withColumn("__edit", F.lit(True))
    both = s_keys.join(h_keys, on=keys, how="full").join(edited, on=keys, how="left")
    smax, hmax = F.col("__smax"), F.col("__hmax")
    change = (
        F.when(F.col("__in_h").isNull(), "new")
        .when(F.col("__in_s").isNull(), "deleted")
        .when(smax.isNull() | hmax.isNull(), "unknown")
        .when(smax > hmax, "newer")
        .when(smax < hmax, "older")
        .when(F.col("__edit").isNull(), "unchanged")
        .otherwise("same_version_edit")
    )
    return both.select(*keys, change.alias("change"))


def customer_source_diff(spark: SparkSession, folder: str) -> DataFrame:
    return source_diff(spark, folder, CUSTOMER)


def address_source_diff(spark: SparkSession, folder: str) -> DataFrame:
    return source_diff(spark, folder, ADDRESS)


def customeraddress_source_diff(spark: SparkSession, folder: str) -> DataFrame:
    return source_diff(spark, folder, CUSTOMERADDRESS)


def source_same_version_edits(spark: SparkSession, folder: str, spec: TableSpec = ADDRESS) -> DataFrame:
    """Source rows whose (key, version) history holds, but with other content: loads miss them."""
    s = _snap(spark, folder)
    src, hist = s.table(spec, "source"), s.table(spec, "history")
    candidates = known_versions(src.where(all_not_null(*spec.keys, spec.version)), hist, spec.keys, spec.version)
    return without_equal_row(candidates, same_versions(hist, candidates, spec))


def source_backdated_versions(spark: SparkSession, folder: str, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Source rows older than the newest version history holds for their key."""
    s = _snap(spark, folder)
    src, hist = s.table(spec, "source"), s.table(spec, "history")
    hmax = (
        max_versions(hist.where(all_not_null(*spec.keys)), spec.keys, spec.version)
        .where(F.col(spec.version).isNotNull())
        .withColumnRenamed(spec.version, "history_max_version")
    )
    return (
        src.where(F.col(spec.version).isNotNull())
        .join(hmax, on=list(spec.keys), how="inner")
        .where(F.col(spec.version) < F.col("history_max_version"))
        .select(*spec.columns, "history_max_version")
    )


def deleted_in_source(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Keys still in current that the source no longer has, with their number of current rows."""
    s = _snap(spark, folder)
    keys = list(spec.keys)
    cur = s.table(spec, "current").where(all_not_null(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("current_rows"))
    src_keys = s.table(spec, "source").select(*keys).where(all_not_null(*keys)).distinct()
    return cur.join(src_keys, on=keys, how="left_anti").select(*keys, "current_rows")


def customer_deleted_in_source(spark: SparkSession, folder: str) -> DataFrame:
    return deleted_in_source(spark, folder, CUSTOMER)


def customeraddress_deleted_in_source(spark: SparkSession, folder: str) -> DataFrame:
    return deleted_in_source(spark, folder, CUSTOMERADDRESS)


# ------------------------------------------------------------------ intervals and moves
def history_intervals(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Each distinct history row with ``valid_to``, the key's next version (type 2 view)."""
    hist = _snap(spark, folder).table(spec, "history")
    keys, v = list(spec.keys), spec.version
    rows = hist.where(all_not_null(*keys, v)).distinct()
    nxt = next_version(rows.select(*keys, v).distinct(), keys, v, out="valid_to")
    return rows.join(nxt, on=[*keys, v], how="inner").select(*spec.columns, "valid_to")


def customer_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return history_intervals(spark, folder, CUSTOMER)


def address_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return history_intervals(spark, folder, ADDRESS)


def customeraddress_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return history_intervals(spark, folder, CUSTOMERADDRESS)


def partition_moves(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Changes of the partition column between consecutive versions of a key."""
    hist = _snap(spark, folder).table(spec, "history")
    keys, v, p = list(spec.keys), spec.version, spec.partition_by
    held = hist.where(all_not_null(*keys, v)).select(*keys, v, p).distinct()
    nxt = next_version(held.select(*keys, v).distinct(), keys, v, out="to_version").where(F.col("to_version").isNotNull())
    start = held.join(nxt, on=[*keys, v]).select(
        *keys, F.col(v).alias("from_version"), "to_version", F.col(p).alias(f"from_{p}")
    )
    end = held.select(*keys, F.col(v).alias("to_version"), F.col(p).alias(f"to_{p}"))
    return (
        start.join(end, on=[*keys, "to_version"])
        .where(~F.col(f"from_{p}").eqNullSafe(F.col(f"to_{p}")))
        .select(*keys, "from_version", "to_version", f"from_{p}", f"to_{p}")
        .distinct()
    )


def customer_territory_moves(spark: SparkSession, folder: str) -> DataFrame:
    return partition_moves(spark, folder, CUSTOMER)


def address_state_moves(spark: SparkSession, folder: str) -> DataFrame:
    return partition_moves(spark, folder, ADDRESS)


# ------------------------------------------------------------------------ profiles
def history_versions_per_key(spark: SparkSession, folder: str, spec: TableSpec = ADDRESS) -> DataFrame:
    """Rows, distinct versions and first/last version per key, to spot hot and runaway keys."""
    hist = _snap(spark, folder).table(spec, "history")
    v = spec.version
    return (
        hist.where(all_not_null(*spec.keys))
        .groupBy(*spec.keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(v).alias("versions"),
            F.min(v).alias("first_version"),
            F.max(v).alias("last_version"),
        )
    )


def _per_table(frames: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        lambda a, b: a.unionByName(b),
        [df.select(F.lit(name).alias("table_name"), *df.columns) for name, df in frames.items()],
    )


def history_changes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct keys per UTC day of modification in each history layer."""
    s = _snap(spark, folder)
    frames = {}
    for name, spec in TABLES.items():
        hist = s.table(spec, "history").where(F.col(spec.version).isNotNull())
        frames[name] = hist.groupBy(utc_date(spec.version).alias("change_date")).agg(
            F.count(F.lit(1)).alias("row_count"), F.countDistinct(*spec.keys).alias("key_count")
        )
    return _per_table(frames)


def history_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition value (NULL its own group) in each history layer."""
    s = _snap(spark, folder)
    frames = {
        name: s.table(spec, "history")
        .groupBy(F.col(spec.partition_by).cast("int").alias("partition_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        for name, spec in TABLES.items()
    }
    return _per_table(frames)


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every table in every layer."""
    s = _snap(spark, folder)
    frames = []
    for name, spec in TABLES.items():
        for layer in ("source", "history", "current"):
            frames.append(
                s.table(spec, layer).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count")
            )
    return reduce(lambda a, b: a.unionByName(b), frames)


def history_unmatchable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per history layer that can never reach current: NULL key part or NULL version."""
    s = _snap(spark, folder)
    frames = {}
    for name, spec in TABLES.items():
        hist = s.table(spec, "history")
        null_key = any_null(*spec.keys)
        frames[name] = hist.agg(
            F.count(F.when(null_key, 1)).alias("null_key_rows"),
            F.count(F.when(~null_key & F.col(spec.version).isNull(), 1)).alias("null_version_rows"),
        )
    return _per_table(frames)


def history_distinct_keys_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL keys per history layer (about 1 % error)."""
    s = _snap(spark, folder)
    frames = {}
    for name, spec in TABLES.items():
        hist = s.table(spec, "history").where(all_not_null(*spec.keys))
        key = F.col(spec.keys[0]) if len(spec.keys) == 1 else F.struct(*spec.keys)
        frames[name] = hist.agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_keys"))
    return _per_table(frames)


# --------------------------------------------------------------- refresh planning
def refresh_conflicts(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Keys with several latest history rows and how many current rows each would hit."""
    s = _snap(spark, folder)
    keys = list(spec.keys)
    multi = (
        latest(s.table(spec, "history"), keys, spec.version)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("latest_rows"))
        .where(F.col("latest_rows") > 1)
    )
    cur = s.table(spec, "current").where(all_not_null(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("current_rows"))
    return multi.join(cur, on=keys, how="left").select(
        *keys, "latest_rows", F.coalesce(F.col("current_rows"), F.lit(0)).cast("bigint").alias("current_rows")
    )


def customer_refresh_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_conflicts(spark, folder, CUSTOMER)


def customeraddress_refresh_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_conflicts(spark, folder, CUSTOMERADDRESS)


def address_refresh_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_conflicts(spark, folder, ADDRESS)


def _latest_summary(latest_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key: number of latest rows and one of them (the only one when there is one)."""
    return latest_rows.groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("__s_rows"), F.min(F.struct(*spec.columns)).alias("__s_row")
    )


def refresh_plan(spark: SparkSession, folder: str, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Dry run of a refresh: insert, keep, conflict, unchanged or update per key."""
    s = _snap(spark, folder)
    keys = list(spec.keys)
    summary = _latest_summary(latest(s.table(spec, "history"), keys, spec.version), spec)
    cur = s.table(spec, "current").where(all_not_null(*keys))
    per_row = cur.join(summary, on=keys, how="left")
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("__s_row")[c]) for c in spec.columns])
    moved = ~F.col(spec.partition_by).eqNullSafe(F.col("__s_row")[spec.partition_by])
    cur_summary = per_row.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__c_rows"),
        F.bool_and(F.coalesce(equal, F.lit(False))).alias("__all_equal"),
        F.bool_or(F.coalesce(moved, F.lit(False))).alias("__any_moved"),
    )
    plan = summary.select(*keys, "__s_rows").join(cur_summary, on=keys, how="full")
    action = (
        F.when(F.col("__c_rows").isNull(), "insert")
        .when(F.col("__s_rows").isNull(), "keep")
        .when(F.col("__s_rows") > 1, "conflict")
        .when(F.col("__all_equal"), "unchanged")
        .otherwise("update")
    )
    moves = (action == "update") & F.coalesce(F.col("__any_moved"), F.lit(False))
    return plan.select(*keys, action.alias("action"), moves.alias("moves_partition"))


def customer_refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_plan(spark, folder, CUSTOMER)


def customeraddress_refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_plan(spark, folder, CUSTOMERADDRESS)


def refresh_moves(spark: SparkSession, folder: str, spec: TableSpec = ADDRESS) -> DataFrame:
    """Current rows a refresh would move to another partition, counted per pair of values."""
    s = _snap(spark, folder)
    keys, p = list(spec.keys), spec.partition_by
    narrow = s.table(spec, "history").select(*keys, spec.version, p)
    summary = latest(narrow, keys, spec.version).groupBy(*keys).agg(F.count(F.lit(1)).alias("__s_rows"), F.min(p).alias("__s_to"))
    summary = summary.where(F.col("__s_rows") == 1)
    cur = s.table(spec, "current").select(*keys, p)
    return (
        cur.join(summary, on=keys, how="inner")
        .select(F.col(p).alias(f"from_{p}"), F.col("__s_to").alias(f"to_{p}"))
        .where(~F.col(f"from_{p}").eqNullSafe(F.col(f"to_{p}")))
        .groupBy(f"from_{p}", f"to_{p}")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def address_refresh_moves(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_moves(spark, folder, ADDRESS)


def customer_refresh_moves(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_moves(spark, folder, CUSTOMER)


def current_drift(spark: SparkSession, folder: str, spec: TableSpec = ADDRESS) -> DataFrame:
    """Keys whose current rows differ (as a multiset) from what a rebuild would give."""
    s = _snap(spark, folder)
    keys = list(spec.keys)
    rebuilt = latest(s.table(spec, "history"), keys, spec.version)
    cur = s.table(spec, "current").where(all_not_null(*keys))
    per_key = multiset_counts(rebuilt, cur).groupBy(*keys).agg(
        (F.sum("left_rows") > 0).alias("__in_l"),
        (F.sum("right_rows") > 0).alias("__in_c"),
        F.max((F.col("left_rows") != F.col("right_rows")).cast("int")).alias("__differs"),
    )
    status = F.when(~F.col("__in_l"), "only_current").when(~F.col("__in_c"), "only_history").otherwise("different")
    return per_key.where(F.col("__differs") == 1).select(*keys, status.alias("status"))


def address_current_drift(spark: SparkSession, folder: str) -> DataFrame:
    return current_drift(spark, folder, ADDRESS)


def customer_current_drift(spark: SparkSession, folder: str) -> DataFrame:
    return current_drift(spark, folder, CUSTOMER)


def customeraddress_current_drift(spark: SparkSession, folder: str) -> DataFrame:
    return current_drift(spark, folder, CUSTOMERADDRESS)


def current_duplicate_keys(spark: SparkSession, folder: str, spec: TableSpec = ADDRESS) -> DataFrame:
    """Keys held by more than one current row."""
    cur = _snap(spark, folder).table(spec, "current")
    return (
        cur.groupBy(*spec.keys)
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(spec.version).alias("versions"))
        .where(F.col("row_count") > 1)
    )

"""Jobs that rewrite only some partitions of a layer: compaction of crowded ones, and the nightly run that
refreshes current from what was just appended."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.columns import all_not_null
from lakeloom.operators.merge import check_no_conflicts, upsert
from lakeloom.operators.versions import latest
from lakeloom.plans.context import JobRun
from lakeloom.plans.lake import for_each_table
from lakeloom.plans.loads import stage_incremental
from lakeloom.session import checkpoint_dir
from lakeloom.sources.layer import Lake, Layer, PendingCommit
from lakeloom.sources.partitions import in_partitions, partition_files, stage_partitions
from lakeloom.spec import ADDRESS, TABLES

# A compacted partition gets a file for each of so many bytes, but never more files than allowed.
FILE_BYTES = 256 << 20


def compact_partitions(layer: Layer, most_files: int) -> DataFrame:
    """Rewrite the partitions that have more than ``most_files`` files, into that many at most.

    The rows stay the same, repeats and NULLs included; the files of other partitions aren't touched. Returns a
    row per partition: ``files_before``, ``rewritten``, ``files_after`` and ``row_count``.
    """
    column, base = layer.partition_by, layer.require().latest_version()
    before = partition_files(layer, base).collect()  # a row per partition
    crowded = {r[column]: min(most_files, -(-r["bytes"] // FILE_BYTES)) for r in before if r["files"] > most_files}
    if crowded:
        rows = in_partitions(layer.read(base), column, list(crowded))
        # Rows are dealt by their key and version, so that a key with very many versions fills several files.
        files = reduce(lambda rest, c: F.when(F.col(column).eqNullSafe(F.lit(c[0])), c[1]).otherwise(rest), crowded.items(), F.lit(1))
        dealt = rows.withColumn("file_no", F.pmod(F.xxhash64(*layer.spec.key_and_version), files)).repartition(column, "file_no")
        stage_partitions(layer, dealt, list(crowded), {"job": "compact", "table": layer.spec.name}, base, arranged=True).publish()
    counts = layer.spark.createDataFrame([(r[column], r["files"], r[column] in crowded) for r in before], f"{column} int, files_before long, rewritten boolean")
    after = partition_files(layer).select(F.col(column).alias("value"), "files", "row_count")
    return counts.join(after, F.col(column).eqNullSafe(F.col("value"))).select(column, "files_before", "rewritten", F.col("files").alias("files_after"), "row_count")


def store_by_year(rows: DataFrame, layer: Layer) -> None:
    """Store ``rows`` with a file for each partition and year of the version, as yearly loads leave them."""
    rows = rows.withColumn("version_year", F.year(F.to_utc_timestamp(layer.spec.version, F.current_timezone())))
    first, last = rows.agg(F.min("version_year"), F.max("version_year")).first()
    years = 1 if first is None else last - first + 2
    # A task writes one file for each partition it holds, so it must not hold two years of one partition.
    year = F.coalesce(F.col("version_year") - (first or 0) + 1, F.lit(0))
    task = F.pmod(F.coalesce(layer.partition_by, F.lit(0)), F.lit(16)) * years + year
    segment = layer.write_segment(rows.repartitionById(16 * years, task.cast("int")), arranged=True)
    layer.commit("replace", [segment], {"job": "yearly", "table": layer.spec.name})


def address_history_compact_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the states of address history that are stored in more than eight files."""
    run = JobRun(spark, folder, "address-history-compact-partitions")
    history = run.lake.history(ADDRESS)
    store_by_year(run.given(ADDRESS, "history"), history)
    return compact_partitions(history, most_files=8)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that two tables don't share, with ``change``: how many more of them ``after`` holds. NULLs are equal."""
    both = before.withColumn("change", F.lit(-1)).union(after.withColumn("change", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("change").alias("change")).where("change <> 0")


def stage_delta_refresh(appended: DataFrame, history: DataFrame, current: Layer) -> tuple[PendingCommit | None, DataFrame]:
    """Refresh current for the keys of the rows that history just gained, and stage the partitions that change.

    All other rows stay, even outdated ones. Fails before writing if a current row matches several newest
    rows. First only the keys of current are read, to find the partitions that hold some of those looked for;
    only these are read whole. Returns the staged commit (None if no row changes) and, per partition,
    ``rows_added`` and ``rows_removed``.
    """
    spec = current.spec
    keys, column, base = list(spec.keys), spec.partition_by, current.require().latest_version()
    checkpoint_dir(current.spark)
    sought = appended.where(all_not_null(*keys)).select(*keys).distinct()
    newest = latest(history.join(sought, keys, "left_semi").select(*spec.columns), keys, spec.version).checkpoint()
    found = newest.select(*keys).distinct().checkpoint()
    target = current.read(base)
    holding = [r[column] for r in target.select(*keys, column).join(found, keys, "left_semi").select(column).distinct().collect()]
    before = in_partitions(target, column, holding).join(found, keys, "left_semi").select(*spec.columns).checkpoint()
    check_no_conflicts(before, newest, keys, what=f"refresh of {spec.name}")
    after = upsert(before, newest, keys).checkpoint()
    changes = changed_rows(before, after).groupBy(column).agg(
        F.sum(F.greatest("change", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("rows_removed")
    ).checkpoint()
    touched = [r[column] for r in changes.select(column).collect()]
    if not touched:
        return None, changes
    others = in_partitions(target, column, touched).join(found, keys, "left_anti").select(*spec.columns)
    rows = others.unionByName(in_partitions(after, column, touched))
    return stage_partitions(current, rows, touched, {"job": "delta-refresh", "table": spec.name}, base), changes


def delta_run(lake: Lake, sources: dict[str, DataFrame]) -> DataFrame:
    """The nightly run over all tables at the cost of what changed: history gains the unseen rows of each
    source, and current is refreshed for their keys only.

    All rows are written before any are published. Returns a row per table and partition of current:
    ``rows_added``, ``rows_removed``, its ``row_count`` afterwards, and whether it was ``rewritten``.
    """

    def stage(name, spec):
        loaded = stage_incremental(sources[name], lake.history(spec))
        return loaded, *stage_delta_refresh(loaded.written(), loaded.rows(), lake.current(spec))

    staged = for_each_table(stage)
    reports = []
    for name, (loaded, refreshed, changes) in staged.items():
        loaded.publish()
        if refreshed:
            refreshed.publish()
        column = TABLES[name].partition_by
        zero = F.lit(0).cast("long")
        held = partition_files(lake.current(TABLES[name])).select(column, zero.alias("rows_added"), zero.alias("rows_removed"), "row_count")
        both = held.union(changes.select(column, "rows_added", "rows_removed", zero))
        sums = both.groupBy(F.col(column).alias("partition_value")).agg(*[F.sum(c).alias(c) for c in ("rows_added", "rows_removed", "row_count")])
        reports.append(sums.select(F.lit(name).alias("table_name"), "*", (F.col("rows_added") + F.col("rows_removed") > 0).alias("rewritten")))
    return reduce(DataFrame.unionByName, reports)


def lake_delta_run(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run from the given layers that rewrites only the partitions of current whose rows change."""
    run = JobRun(spark, folder, "lake-delta-run")

    def prepare(_, spec):
        run.adopt(spec, "history")
        run.lake.current(spec).replace(run.given(spec, "current"))

    for_each_table(prepare)
    return delta_run(run.lake, {name: run.source(spec) for name, spec in TABLES.items()})

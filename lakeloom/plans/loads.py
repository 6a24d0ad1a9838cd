"""The four load shapes, each defined once and driven by a :class:`TableSpec`.

* full load: replace history with a source snapshot (static overwrite: partitions missing from
  the snapshot disappear);
* incremental load: append the source rows whose (key, version) history has not seen;
* rebuild: replace current with the latest rows of history;
* refresh: upsert the latest rows of history into current, never deleting.

Every job writes a new segment and then publishes it with one log entry (see
:mod:`lakeloom.sources.layer`), so a stopped job leaves the previous layer readable and a rerun
gives the one-run result. The ``stage_*`` functions stop before publishing and return the
pending commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import MergeConflictError
from lakeloom.operators.merge import MergeMaps, check_no_conflicts, upsert
from lakeloom.operators.versions import latest, new_versions
from lakeloom.sources.layer import Layer, PendingCommit
from lakeloom.sources.seen_pairs import SeenPairs
from lakeloom.spec import TableSpec


def _info(job: str, spec: TableSpec, **extra) -> dict:
    return {"job": job, "table": spec.name, **extra}


def stage_full(source: DataFrame, history: Layer, limit: int | None = None) -> PendingCommit:
    rows = source.select(*history.spec.columns)
    if limit is not None:
        # A seed load keeps n rows so that a later incremental load has a backlog. Taking the
        # first n in column order makes the seed repeatable; Spark plans it as a top-n per
        # partition merged on one task (n rows each), not as a full sort.
        order = [F.col(c).asc_nulls_first() for c in history.spec.columns]
        rows = rows.orderBy(*order).limit(limit)
    return history.stage(rows, "replace", _info("full" if limit is None else "seed", history.spec, limit=limit))


def load_full(source: DataFrame, history: Layer, limit: int | None = None) -> int:
    """Replace the whole history layer with ``source`` (or ``limit`` of its rows)."""
    return stage_full(source, history, limit).publish()


def stage_incremental(source: DataFrame, history: Layer, seen: SeenPairs | None = None) -> PendingCommit:
    """``seen``: history's pairs in a bucketed table, which spares the load a shuffle of all of them."""
    spec = history.spec
    base = history.require().latest_version()
    existing = seen.read(base) if seen else history.read(base)
    fresh = new_versions(source.select(*spec.columns), existing, spec.keys, spec.version)
    return history.stage(fresh, "append", _info("incremental", spec), base_version=base)


def load_incremental(source: DataFrame, history: Layer, seen: SeenPairs | None = None) -> int:
    """Append the unseen (key, version) rows of ``source``; fails if history does not exist."""
    return stage_incremental(source, history, seen).publish()


def stage_rebuild(history: DataFrame, current: Layer) -> PendingCommit:
    spec = current.spec
    base = current.latest_version()
    rows = latest(history.select(*spec.columns), spec.keys, spec.version)
    return current.stage(rows, "replace", _info("rebuild", spec), base_version=base)


def rebuild(history: DataFrame, current: Layer) -> int:
    """Replace the current layer with the latest rows of ``history``."""
    return stage_rebuild(history, current).publish()


def stage_merge(
    source: DataFrame,
    current: Layer,
    maps: MergeMaps = MergeMaps(),
    when_matched: bool = True,
    when_not_matched: bool = True,
    job: str = "merge",
) -> PendingCommit:
    """Upsert ``source`` into the current layer and stage the merged layer.

    Fails with :class:`MergeConflictError` before writing if a target row matches several
    source rows. The source is read by the check and by both joins of the merge, so it is
    persisted for the duration of the job.
    """
    spec = current.spec
    base = current.require().latest_version()
    target = current.read(base)
    src = source.select(*spec.columns).persist()
    try:
        if when_matched:
            check_no_conflicts(target, src, spec.keys, what=f"{job} of {spec.name}")
        merged = upsert(target, src, spec.keys, maps, when_matched, when_not_matched, action="merge_action")
        counts = {"updated": F.col("merge_action") == "update", "inserted": F.col("merge_action") == "insert"}
        return current.stage(merged, "replace", _info(job, spec), base_version=base, counts=counts)
    finally:
        src.unpersist()


def stage_refresh(history: DataFrame, current: Layer) -> PendingCommit:
    spec = current.spec
    newest = latest(history.select(*spec.columns), spec.keys, spec.version)
    return stage_merge(newest, current, job="refresh")


def refresh(history: DataFrame, current: Layer) -> int:
    """Upsert the latest rows of ``history`` into the current layer; fails if it is missing."""
    return stage_refresh(history, current).publish()


def merge(source: DataFrame, current: Layer, maps: MergeMaps = MergeMaps(), **kw) -> int:
    return stage_merge(source, current, maps, **kw).publish()


__all__ = [
    "MergeConflictError",
    "load_full",
    "load_incremental",
    "merge",
    "rebuild",
    "refresh",
    "stage_full",
    "stage_incremental",
    "stage_merge",
    "stage_rebuild",
    "stage_refresh",
]

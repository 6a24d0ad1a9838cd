"""Upsert of a source frame into a target frame, with merge semantics.

A target row whose key equals that of exactly one source row takes that row's values for the
columns of the update map (unconditionally: an older version or a NULL still wins). Target
rows matching nothing stay as they are; nothing is ever deleted. Source rows matching no target
row are inserted through the insert map, repeats included. A target row matched by several
source rows is an error, detected by :func:`find_conflicts` before anything is written.

The result is built from two joins instead of a full outer join: a left outer join of the target
with the source (a hot key on the target side streams through it, and adaptive execution can
split it), and an anti join of the source against the target's distinct keys (which are
combined map-side, and where adaptive execution can split a hot source key). A sort-merge full
outer join would instead buffer every row of a key from both sides in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import MergeConflictError
from lakeloom.functions.columns import all_not_null
from lakeloom.session import checkpoint_dir, job_description

_S = "__src_"
_HIT = "__src_matched"


@dataclass(frozen=True)
class MergeMaps:
    """Target column -> source column, for matched updates and for inserts.

    ``None`` means every column under its own name. Target columns missing from ``update`` keep
    their value; columns missing from ``insert`` are inserted as NULL.
    """

    update: dict[str, str] | None = None
    insert: dict[str, str] | None = None


def find_conflicts(target: DataFrame, source: DataFrame, keys: list[str] | tuple[str, ...], sample: int = 20):
    """Keys with several source rows that also occur in the target: a bounded sample of them."""
    multi = (
        source.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    target_keys = target.select(*keys).where(all_not_null(*keys)).distinct()
    return multi.join(target_keys, on=list(keys), how="left_semi").limit(sample).collect()


def check_no_conflicts(target: DataFrame, source: DataFrame, keys: list[str] | tuple[str, ...], what: str = "") -> None:
    with job_description(source.sparkSession, f"{what or 'merge'}: check for several matches"):
        hits = find_conflicts(target, source, keys)
    if hits:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in hits[:5])
        raise MergeConflictError(
            f"{what or 'merge'}: target rows match several source rows, e.g. key {shown}",
            sample=[r.asDict() for r in hits],
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str] | tuple[str, ...],
    maps: MergeMaps = MergeMaps(),
    when_matched: bool = True,
    when_not_matched: bool = True,
    action: str | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` (plain equality). Call
    :func:`check_no_conflicts` first; this function assumes at most one match per target row.
    ``action`` names a further column that says ``update`` or ``insert`` for the rows so treated."""
    columns = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    update = maps.update if maps.update is not None else {c: c for c in columns if c not in keys}
    insert = maps.insert if maps.insert is not None else {c: c for c in columns}

    # The source is shuffled by key for each join. Adaptive execution splits a key with very many
    # rows only if both inputs come straight from a shuffle, so the distinct keys are checkpointed.
    src = source.select(*[F.col(c).alias(_S + c) for c in source.columns], F.lit(True).alias(_HIT))
    src_keys = [_S + k for k in keys]

    if when_matched:
        cond = reduce(lambda a, b: a & b, [target[k] == src[_S + k] for k in keys])
        joined = target.join(src, on=cond, how="left")
        matched = F.col(_HIT).isNotNull()
        result = joined.select(
            *[
                (F.when(matched, F.col(_S + update[c])).otherwise(target[c]) if c in update else target[c])
                .cast(types[c])
                .alias(c)
                for c in columns
            ],
            *([F.when(matched, "update").alias(action)] if action else []),
        )
    else:
        result = target.select(*columns, *([F.lit(None).cast("string").alias(action)] if action else []))

    if when_not_matched:
        target_keys = target.select(*[F.col(k).alias(_S + k) for k in keys]).where(all_not_null(*src_keys)).distinct()
        checkpoint_dir(target.sparkSession)
        target_keys = target_keys.checkpoint()
        fresh = src.join(target_keys, on=src_keys, how="left_anti")
        inserted = fresh.select(
            *[
                (F.col(_S + insert[c]) if c in insert else F.lit(None)).cast(types[c]).alias(c)
                for c in columns
            ],
            *([F.lit("insert").alias(action)] if action else []),
        )
        result = result.unionByName(inserted)
    return result

"""Change detection and "latest version per key".

Change detection compares (key, version) pairs, not a high-water mark: a back-dated version is
new if the pair is unseen, and an edit that keeps its version is not. "Latest" keeps every row
tied at a key's highest version and drops rows whose key parts or version are NULL.

Both are written as aggregate-then-join rather than a window over the key: the aggregate is
combined map-side, and the join is on (key, version), so a key holding a large share of all
rows is spread over many tasks by its versions instead of landing in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import all_not_null


def max_versions(df: DataFrame, keys: list[str] | tuple[str, ...], version: str) -> DataFrame:
    """Highest non-NULL version per key; a NULL key part forms its own group, and a key whose
    versions are all NULL gets NULL."""
    return df.groupBy(*keys).agg(F.max(version).alias(version))


def latest(df: DataFrame, keys: list[str] | tuple[str, ...], version: str) -> DataFrame:
    """Rows whose version equals their key's maximum; ties and exact repeats all survive."""
    cols = df.columns
    rows = df.where(all_not_null(*keys, version))
    maxes = max_versions(rows, keys, version)
    return rows.join(maxes, on=[*keys, version], how="left_semi").select(*cols)


def latest_distinct(df: DataFrame, keys: list[str] | tuple[str, ...], version: str) -> DataFrame:
    """The distinct rows among the latest rows (repeats folded before the join)."""
    return latest(df.distinct(), keys, version)


def settle_ties(rows: DataFrame, keys: list[str] | tuple[str, ...], tie_break: str) -> DataFrame:
    """Of each key's rows those with the greatest ``tie_break``; NULL is the smallest, and bytes
    compare as unsigned numbers from the left."""
    best = rows.groupBy(*keys).agg(F.max(F.struct(tie_break)).alias("__best"))
    return rows.join(best, list(keys)).where(F.col(tie_break).eqNullSafe(F.col("__best")[tie_break])).select(*rows.columns)


def as_of(df: DataFrame, keys: list[str] | tuple[str, ...], version: str, at: Column) -> DataFrame:
    """The latest rows among versions at or before ``at``: the table as it stood then."""
    return latest(df.where(F.col(version) <= at), keys, version)


def seen_versions(history: DataFrame, keys: list[str] | tuple[str, ...], version: str) -> DataFrame:
    """Distinct (key, version) pairs of history; only these columns are read."""
    return history.select(*keys, version).where(all_not_null(*keys, version)).distinct()


def new_versions(source: DataFrame, history: DataFrame, keys: list[str] | tuple[str, ...], version: str) -> DataFrame:
    """Source rows whose (key, version) pair history has not seen, repeats included.

    Plain equality: a row with a NULL key part or version never matches and is always new.
    History is read for its key and version columns only; its pairs are de-duplicated map-side,
    and that aggregate's hash partitioning on (key, version) is what the anti join needs, so each
    side is shuffled once.
    """
    cols = source.columns
    return source.join(seen_versions(history, keys, version), on=[*keys, version], how="left_anti").select(*cols)


def known_versions(source: DataFrame, history: DataFrame, keys: list[str] | tuple[str, ...], version: str) -> DataFrame:
    """Source rows whose (key, version) pair history already holds."""
    cols = source.columns
    return source.join(seen_versions(history, keys, version), on=[*keys, version], how="left_semi").select(*cols)

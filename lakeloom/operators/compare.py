"""Row comparisons where two NULLs count as equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_equal_row(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """Rows (repeats kept) for which no row of ``reference`` is equal in every column.

    ``reference`` is de-duplicated first, which is combined map-side; the anti join then uses
    every column as a null-safe join key.
    """
    cols = rows.columns
    ref = reference.select(*cols).distinct()
    cond = None
    for c in cols:
        term = rows[c].eqNullSafe(ref[c])
        cond = term if cond is None else cond & term
    return rows.join(ref, on=cond, how="left_anti").select(*cols)


def multiset_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each distinct row of either frame with its number of copies on both sides.

    A union and one aggregation (grouping treats NULLs as equal), so no wide null-safe join is
    needed. Columns: the row's columns plus ``left_rows`` and ``right_rows``.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(*cols, F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    return tagged.groupBy(*cols).agg(F.sum("__l").alias("left_rows"), F.sum("__r").alias("right_rows"))

"""Parallel extraction of an operational table, split by key ranges of even size.

The ranges start at quantiles of the key, so that gaps between keys and keys with many rows don't make one
range much longer than the others. The first range also takes NULL keys and those below its start, the
last everything from its start upwards: a row that arrives after the quantiles were taken is still
read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.errors import SchemaMismatchError
from lakeloom.sources.tables import read_table, schema_differences
from lakeloom.spec import TableSpec


def key_range_predicates(column: str, starts: list[int]) -> list[str]:
    """SQL predicates that cover every value of ``column`` (NULL included) exactly once; all ranges but the
    first begin at one of ``starts``."""
    starts = sorted(set(starts))
    if not starts:
        return ["1 = 1"]
    middle = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(starts, starts[1:])]
    return [f"{column} < {starts[0]} OR {column} IS NULL", *middle, f"{column} >= {starts[-1]}"]


def quantile_query(table: str, column: str, ranges: int) -> str:
    """The first key of each of ``ranges`` equal parts of a database table, at most one row each."""
    parts = f"SELECT {column} AS k, NTILE({ranges}) OVER (ORDER BY {column}) AS part FROM {table} WHERE {column} IS NOT NULL"
    return f"(SELECT part, MIN(k) AS first_key FROM ({parts}) parts GROUP BY part) quantiles"


def type_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a database table's own columns and the declared ones.

    A smaller integer type than declared is fine, since every value fits. Columns that aren't declared are not read."""
    sizes = {T.ByteType(): 1, T.ShortType(): 2, T.IntegerType(): 4, T.LongType(): 8}
    wanted = {f.name.lower(): f.dataType for f in declared.fields}
    fields = []
    for f in actual.fields:
        want = wanted.get(f.name.lower())
        if want is not None:
            fits = f.dataType in sizes and sizes[f.dataType] <= sizes.get(want, 0)
            fields.append(T.StructField(f.name, want if fits else f.dataType))
    return schema_differences(T.StructType(fields), declared)


def jdbc_custom_schema(spec: TableSpec) -> str:
    """``customSchema`` option for a JDBC read with the declared types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in spec.schema.fields)


def read_jdbc_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    spec: TableSpec,
    ranges: int,
    properties: dict[str, str],
    split_column: str | None = None,
) -> DataFrame:
    """Read a database table in ``ranges`` parallel connections, split on its first key column.

    The table's own column types are compared with the declared ones first, since ``customSchema`` would hide
    a difference: a missing column or another type fails with :class:`SchemaMismatchError` before a row is
    read. One query then finds where the ranges start, and each is a partition with its own ``WHERE`` clause.
    """
    problems = type_differences(spark.read.jdbc(url, table, properties=properties).schema, spec.schema)
    if problems:
        raise SchemaMismatchError(f"{table}: " + "; ".join(problems))
    column = split_column or spec.keys[0]
    quantiles = spark.read.jdbc(url, quantile_query(table, column, ranges), properties=properties).collect()  # a row per range
    starts = sorted(int(r["first_key"]) for r in quantiles)[1:]
    props = {**properties, "customSchema": jdbc_custom_schema(spec)}
    return spark.read.jdbc(url, table, predicates=key_range_predicates(column, starts), properties=props).select(*spec.columns)


def extract_file_table_in_ranges(spark: SparkSession, path: str, spec: TableSpec, ranges: int) -> DataFrame:
    """A table stored as files, in ``ranges`` partitions split on its first key column."""
    return read_table(spark, path, spec).repartitionByRange(ranges, spec.keys[0])


def with_range_numbers(rows: DataFrame, column: str, ranges: int) -> DataFrame:
    """``rows`` with a ``range_no`` from 1 to ``ranges``, in the order of the key ``column``.

    All rows of one key share a range. Without its most frequent key, no range holds many more rows than an equal
    share. NULL keys are in the first range."""
    shares = [k / ranges for k in range(1, ranges)]
    starts = rows.agg(F.percentile_approx(column, shares, 100_000)).first()[0] if shares else None
    after = [F.when(F.col(column) >= start, 1).otherwise(0) for start in sorted(set(starts or []))]
    return rows.withColumn("range_no", sum(after, F.lit(1)))

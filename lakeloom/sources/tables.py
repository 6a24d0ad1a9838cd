"""Reading snapshot tables with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeloom.errors import SchemaMismatchError
from lakeloom.spec import TableSpec


def table_path(folder: str, name: str) -> str:
    """Where a snapshot folder keeps table ``name``: one Parquet dataset per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table with the spec's declared schema (no inference) in declared column order."""
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def read_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def schema_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between a table's own schema and the declared one."""
    problems = []
    got = {f.name.lower(): f.dataType for f in actual.fields}
    want = {f.name.lower(): f.dataType for f in declared.fields}
    for name, dtype in want.items():
        if name not in got:
            problems.append(f"missing column {name}")
        elif got[name] != dtype:
            problems.append(f"column {name} is {got[name].simpleString()}, declared {dtype.simpleString()}")
    for name in got:
        if name not in want:
            problems.append(f"undeclared column {name}")
    return problems


def check_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail with :class:`SchemaMismatchError` unless ``df`` has exactly the declared columns."""
    problems = schema_differences(df.schema, spec.schema)
    if problems:
        raise SchemaMismatchError(f"{spec.name}: " + "; ".join(problems))
    return df.select(*spec.columns)


class SnapshotFolder:
    """A folder holding ``<table>_<layer>.parquet`` datasets and the lookup tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, spec: TableSpec, layer: str) -> DataFrame:
        return read_table(self.spark, self.path(f"{spec.name}_{layer}"), spec)

    def raw(self, name: str) -> DataFrame:
        """A table with the schema stored in its own files, for schema validation."""
        return self.spark.read.parquet(self.path(name))

    def lookup(self, name: str, schema: T.StructType) -> DataFrame:
        return read_lookup(self.spark, self.path(name), schema)

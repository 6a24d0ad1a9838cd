"""Tiny hand-written tables for the rule tests: key k, version v, payload p, partition g."""

from __future__ import annotations

from pyspark.sql import types as T

from lakeloom.spec import TableSpec

KV = TableSpec(
    name="kv",
    keys=("k",),
    version="v",
    partition_by="g",
    schema=T.StructType(
        [
            T.StructField("k", T.IntegerType(), True),
            T.StructField("v", T.IntegerType(), True),
            T.StructField("p", T.StringType(), True),
            T.StructField("g", T.IntegerType(), True),
        ]
    ),
)


def frame(spark, rows):
    """Rows given as (k, v, p) or (k, v, p, g); g defaults to 0."""
    full = [tuple(r) + (0,) * (4 - len(r)) for r in rows]
    return spark.createDataFrame(full, KV.schema)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)

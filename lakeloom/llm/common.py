"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import new_work_dir, shuffle_files_freed


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    The written table cuts the lineage: a lost executor costs only the tasks it was running,
    never a repetition of the work behind the table, and rows keep the values (such as row
    numbers within a task) that they were first written with. What was shuffled for it is deleted at once,
    so that a job of several such steps needs the disk space of the largest, not of all together.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    with shuffle_files_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_slices(batches, rows: int = 512):
    """Arrow batches cut to at most ``rows`` rows, so that Python holds few long texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_slices(batches, size: int = 1 << 20):
    """Arrow batches cut so that their ``text`` (bytes) has at most ``size`` bytes together, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def arrow_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A record batch of ``schema`` from Python lists or numpy arrays in its column order."""
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


class WordTable(dict):
    """Values of words, computed once per distinct word and kept up to ``limit`` words.

    Beyond the limit the table starts afresh, so memory stays bounded and results don't change.
    """

    def __init__(self, value, limit: int = 150_000):
        super().__init__()
        self.value, self.limit = value, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = self.value(word)
        return found


def bounded_sample(rows: DataFrame, key: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows picked by a hash of ``key``; all rows if there are no more than that."""
    n = rows.count()
    if n <= at_most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(950_000 * at_most / n))

"""Select documents that resemble good ones, by importance resampling.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. Two generative
models, each a distribution over the buckets, describe the target (documents of good quality) and
the raw corpus (all documents). A document's importance is the log ratio of its probabilities under
the two. Adding Gumbel noise and taking the largest sums draws documents without replacement, in
proportion to their importance.
"""

from __future__ import annotations

import re
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import WordTable, bounded_sample, staged, table

TOKENS = re.compile(r"\w+|[^\w\s]+")

token_hashes = WordTable(lambda token: xxhash.xxh64_intdigest(token))


def hashed_ngrams(text: str | None, buckets: int) -> np.ndarray:
    """The bucket of every word and of every pair of neighbouring words."""
    tokens = TOKENS.findall(text or "")
    one = np.fromiter(map(token_hashes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ one[1:]
    return (np.concatenate([one, two]) % np.uint64(buckets)).astype(np.int64)


def importance_weights(docs: DataFrame, good: DataFrame, buckets: int, max_rows: int) -> np.ndarray:
    """For each bucket the log ratio of its share in good documents and in all documents."""
    # The sample is bounded by max_rows, so each task can hold its ids.
    chosen = F.broadcast(bounded_sample(good.select("doc_id").where("doc_id is not null").distinct(), "doc_id", max_rows).withColumn("good", F.lit(True)))

    def count(batches):
        counts = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"].to_pylist()):
                found = np.bincount(hashed_ngrams(text.as_py(), buckets), minlength=buckets)
                counts[0] += found
                if is_good:
                    counts[1] += found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts[0]), pa.array(counts[1])], names=["bucket", "raw", "target"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id", "left").select("text", "good")
    totals = rows.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    counts = np.ones((2, buckets))  # every bucket is taken as seen once more
    for row in totals.collect():  # one row for each bucket
        counts[:, row["bucket"]] += row["raw"], row["target"]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a column without nulls: count values in 1,024 equal ranges,
    then look into the range that holds it. Only the counts reach the driver."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1024
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
        counted = rows.where(F.col(column).between(low, high)).groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counted.collect(), key=lambda r: -r["part"]):
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def importance_sample(docs: DataFrame, good: DataFrame, fraction: float, buckets: int = 10_000, max_rows: int = 40_000, seed: int = 0) -> DataFrame:
    """Draw ``fraction`` of the documents in proportion to their likeness to ``good`` ones.

    ``good`` lists the ``doc_id`` of target documents, of which at most about ``max_rows`` are used.
    Returns the drawn documents as ``doc_id, log_ratio, sample_key, kept`` (always true); a row that
    ties with the last drawn is drawn too. Null texts count as empty and have a log ratio of 0. The
    noise depends on ``doc_id`` and ``seed`` alone, so a repeated run draws the same documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(importance_weights(docs, good, buckets, max_rows))

    @F.arrow_udf("double")
    def log_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([float(shared.value[hashed_ngrams(text.as_py(), buckets)].sum()) for text in texts], pa.float64())

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = staged(docs.select("doc_id", log_ratio(F.col("text").cast("string")).alias("log_ratio")).withColumn("sample_key", F.col("log_ratio") - F.log(-F.log(uniform))), "importance")
    wanted = int(scored.count() * fraction)
    if not wanted:
        return scored.where("false").withColumn("kept", F.lit(True))
    return scored.where(F.col("sample_key") >= kth_largest(scored, "sample_key", wanted)).withColumn("kept", F.lit(True))


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four fifths of all documents, drawn by their likeness to those labelled as good."""
    good = table(spark, sf_dir, "labels").where("quality = 1")
    return importance_sample(table(spark, sf_dir, "documents"), good, fraction=0.8)

"""Link near-duplicate vectors.

Vectors get binary codes by iterative quantisation: a rotation is learned that puts the bits of the
codes as close as possible to the vectors. Slices of the codes are the keys of several hash tables;
near-duplicates agree in most bits, so they meet in some table. Each bit is cut at its median. Vectors that meet are compared by
the cosine of the original vectors, so no wrong link is ever reported.

The length of a slice grows with the logarithm of the number of vectors, and the number of tables is
chosen by trial so that a pair at the threshold is missed with a probability of ``miss`` at most. Large buckets are
split into blocks, and pairs of blocks are compared in tasks of their own. Equal vectors are
compared once, however many copies there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import bounded_sample, staged, table
from lakeloom.operators.components import component_labels

# Vectors of one bucket that are compared in one task.
BLOCK_ROWS = 4096

# With this many hash tables, larger buckets cost less than more tables.
MOST_TABLES = 200


def learned_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A projection whose signs are the code: principal axes, turned so that signs lose little."""
    axes = np.linalg.svd(vectors, full_matrices=True)[2].T if len(vectors) < vectors.shape[1] else np.linalg.eigh(vectors.T @ vectors)[1]
    projected = vectors @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = v.T @ u.T
    return axes @ turn


def neighbours(vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Made-up pairs whose cosine is ``threshold``: half lie apart in any direction, half in one of the data."""
    rng = np.random.default_rng(0)
    here = vectors[rng.permutation(len(vectors))[:4000]]
    here = np.tile(here, (math.ceil(1000 / len(here)), 1))
    aside = np.concatenate([rng.normal(size=here.shape), vectors[rng.integers(len(vectors), size=len(here))] - vectors[rng.integers(len(vectors), size=len(here))]])
    here = np.tile(here, (2, 1))
    aside -= (aside * here).sum(axis=1, keepdims=True) * here
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    real = length[:, 0] > 1e-6
    here, aside = here[real], aside[real] / length[real]
    return here, threshold * here + math.sqrt(1 - threshold**2) * aside


class CodeTables:
    """Keys of ``tables`` hash tables, each a slice of ``width`` bits of some rotation's code.

    Vectors are centred and each bit is cut at its median, so that even vectors with much in common
    spread over the buckets. Tables are added until at most the share ``miss`` of pairs at the
    threshold meets in none; if more than ``MOST_TABLES`` were needed, slices get shorter.
    """

    def __init__(self, sample: np.ndarray, n_vectors: int, threshold: float, miss: float):
        sample = np.unique(sample.round(6), axis=0)  # multiples of one vector count once
        self.centre = sample.mean(axis=0)
        self.rotations: list[np.ndarray] = []
        self.cuts: list[np.ndarray] = []
        pairs = neighbours(sample, threshold)
        widest = int(min(sample.shape[1], max(1, round(math.log2(max(n_vectors, 2) / 64)))))
        for self.width in range(widest, 0, -1):
            self.tables, apart = 0, np.ones(len(pairs[0]), dtype=bool)
            while self.tables == 0 or (apart.mean() > miss and self.tables < MOST_TABLES):
                code = self.tables // (sample.shape[1] // self.width)
                if code == len(self.rotations):
                    self.learn(sample - self.centre)
                for one, other in zip(*(self.slices(vectors, code) for vectors in pairs)):
                    self.tables += 1
                    apart &= one != other
                    if not apart.size or apart.mean() <= miss:
                        break
                if not apart.size:
                    break
            if not apart.size or apart.mean() <= miss:
                break
        self.rotations = self.rotations[: math.ceil(self.tables / (sample.shape[1] // self.width))]

    def learn(self, centred: np.ndarray) -> None:
        """Add a rotation, with cuts halfway between the two middle vectors."""
        self.rotations.append(learned_rotation(centred, len(self.rotations)))
        ordered = np.sort(centred @ self.rotations[-1], axis=0)
        self.cuts.append((ordered[(len(ordered) - 1) // 2] + ordered[min((len(ordered) + 1) // 2, len(ordered) - 1)]) / 2 if len(ordered) > 1 else ordered[0] - 1e-3)

    def slices(self, vectors: np.ndarray, code: int) -> list[np.ndarray]:
        """The keys that one rotation's code gives."""
        bits = ((vectors - self.centre) @ self.rotations[code] > self.cuts[code]).astype(np.int64)
        powers = 1 << np.arange(self.width, dtype=np.int64)
        return [bits[:, k : k + self.width] @ powers for k in range(0, bits.shape[1] - self.width + 1, self.width)]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One row of keys for each vector."""
        found = [keys for code in range(len(self.rotations)) for keys in self.slices(vectors, code)]
        return np.stack(found[: self.tables], axis=1)


def as_matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors of unit length, with zeros after the end of shorter ones."""
    rows = np.zeros((len(column), dims))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector):
    """Whether a vector has a direction: no null or non-finite component, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_pairs(vectors: np.ndarray, side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at or above the threshold: between the sides 1 and 2, or among all if the side is 0."""
    two = side.max() > 0
    found = []
    for start in range(0, len(vectors), 512):
        a, b = np.nonzero(vectors[start : start + 512] @ vectors.T >= threshold)
        a += start
        keep = (a < b) & ((side[a] != side[b]) if two else True)
        found.append((a[keep], b[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


def link_vectors(rows: DataFrame, threshold: float = 0.93, sample_rows: int = 20_000, miss: float = 0.01) -> DataFrame:
    """Links between vectors of the same label whose cosine is ``threshold`` or more.

    ``rows`` has ``vec_id, embedding, label``. Returns one row for each: ``vec_id, n_links`` (other
    rows linked directly), ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``
    (whether that is its own). Rotations are learned from about ``sample_rows`` vectors; all are
    indexed. Vectors with a null label, without direction or with null or non-finite components
    link with nothing, nor do vectors of different lengths. Further columns are ignored.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    good = rows.where(F.col("label").isNotNull() & usable(F.col("embedding")))
    distinct = staged(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumn("id", F.monotonically_increasing_id()), "vectors")
    n, dims = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = bounded_sample(distinct, "embedding", sample_rows).select("embedding").toArrow()["embedding"].combine_chunks()
    codes = spark.sparkContext.broadcast(CodeTables(as_matrix(sample, dims), n, threshold, miss))

    def keys(batches):
        for batch in batches:
            found = codes.value.keys(as_matrix(batch["embedding"], dims)) if batch.num_rows else np.zeros((0, 1), np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(list(found), pa.list_(pa.int64()))], names=["id", "keys"])

    bucket = ["label", "dims", "hash_table", "key"]
    keyed = distinct.select("id", "embedding").mapInArrow(keys, "id long, keys array<long>").select("id", F.posexplode("keys").alias("hash_table", "key"))
    keyed = staged(keyed.join(distinct.select("id", "label", F.size("embedding").alias("dims")), "id"), "vector-keys")
    blocks = keyed.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, own).alias("a"), F.greatest(b, own).alias("b"), F.when(b == own, 0).when(b > own, 1).otherwise(2).alias("side")))
    placed = keyed.join(blocks, bucket).select("id", *bucket, F.explode(cells).alias("cell")).select("id", "hash_table", F.xxhash64(*bucket, "cell.a", "cell.b").alias("cell"), "cell.side")
    dealt = placed.join(distinct, "id").repartition("cell").sortWithinPartitions("cell")

    def compare(batches):
        names = ["id", "n_links", "other"]

        def links(part: pa.Table) -> pa.RecordBatch:
            vectors = as_matrix(part["embedding"].combine_chunks(), dims)
            ids, copies, where = (part[c].to_numpy() for c in ("id", "copies", "hash_table"))
            a, b = linked_pairs(vectors, part["side"].to_numpy(), threshold)
            label = np.unique(part["label"].to_numpy(), return_inverse=True)[1]
            length = part["embedding"].combine_chunks().value_lengths().to_numpy()
            same = (label[a] == label[b]) & (length[a] == length[b]) & (where[a] == where[b])
            a, b = a[same], b[same]
            # A pair that meets in several tables counts in the first.
            all_keys = codes.value.keys(vectors)
            first = np.concatenate([np.zeros(0, bool)] + [(all_keys[a[k : k + 100_000]] == all_keys[b[k : k + 100_000]]).argmax(axis=1) == where[a[k : k + 100_000]] for k in range(0, len(a), 100_000)])
            count = np.bincount(a[first], copies[b[first]], len(ids)) + np.bincount(b[first], copies[a[first]], len(ids))
            group = np.arange(len(ids))
            while True:  # the first row of each group spreads along its links
                least = group.copy()
                np.minimum.at(least, a, group[b])
                np.minimum.at(least, b, group[a])
                if (least == group).all():
                    break
                group = least
            linked = np.union1d(a, b)
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(count[linked].astype(np.int64)), pa.array(ids[group[linked]])], names=names)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch["cell"].to_numpy()
            cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and held[0]["cell"][0].as_py() != cell[start]:
                    yield links(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield links(pa.Table.from_batches(held))

    found = staged(dealt.mapInArrow(compare, "id long, n_links long, other long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    groups = component_labels(found, "id", "other", "group").withColumnRenamed("node", "id")
    known = staged(distinct.join(counts, "id", "left").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id")), "vector-groups")
    names = known.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    known = staged(known.join(names, "group").select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id"), "vector-names")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links among all embeddings."""
    return link_vectors(table(spark, sf_dir, "embeddings"))

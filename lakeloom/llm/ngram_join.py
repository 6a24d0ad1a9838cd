"""Link documents whose sets of word n-grams overlap, and find the groups they form.

A set with many n-grams that no other set has is linked with nothing, which rules out most documents.
Two sets that are similar enough differ in few n-grams. If the n-grams are dealt to more parts (by
hash) than two such sets can differ in, at least one part is the same in both. So the other documents are
gathered into families by equal parts, which takes one sort and no pairs. Within a family the
document by n-gram incidence matrix is multiplied with its own transpose, block by block: each product
with one row gives that document's overlap with all others at once, and pairs below the bound
that follows from their sizes are discarded. Documents that are already known to be in one group
are not compared again.

Equal sets are one document from the start, however many copies there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import WordTable, small_slices, staged, table
from lakeloom.operators.components import component_labels

PRIME = np.uint64(0x9E3779B97F4A7C15)

# About so many n-grams make a block of the incidence matrix.
BLOCK_NGRAMS = 1_000_000

# Sizes are put in classes, each this much wider than the one before.
CLASS_WIDTH = 1.3

# Ids to look up are marked in so many bits, which take 10 MB at most once they are broadcast.
LOOKUP_BITS = 1 << 24

word_hashes = WordTable(lambda word: xxhash.xxh64_intdigest(word))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * PRIME
    return x ^ (x >> np.uint64(29))


def ngram_set(text: bytes | None, n: int) -> np.ndarray:
    """The sorted hashes of a text's distinct word n-grams; with fewer words, the whole text's.

    Words are parted by ASCII white space; A to Z count as small letters."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(n, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = mixed(total ^ hashes[k : len(words) - size + 1 + k])
    return np.unique(total)


def set_key(ngrams: np.ndarray) -> int | None:
    """A signed 64-bit key of a set; None for the empty one."""
    return xxhash.xxh64_intdigest(ngrams.tobytes()) - (1 << 63) if len(ngrams) else None


def size_class(n: int) -> int:
    return int(np.log(n) / np.log(CLASS_WIDTH) + 1e-9)


def set_parts(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, so that two sets of at least ``percent`` similarity share one.

    Such sets differ in at most (100 - percent) / percent of the smaller one's size. The
    number of parts depends on the size class of the smaller set, which is the set's own or one of
    those down to ``percent`` of its size. There are some more parts than differences, as empty parts don't count."""
    n, found = len(ngrams), []
    for c in range(size_class(max(1, -(-n * percent // 100))), size_class(n) + 1):
        differ = int(CLASS_WIDTH ** (c + 1) * (100 - percent) / percent)
        parts = 1 if differ == 0 else differ + 1 + max(14, differ // 10)
        sums = np.zeros(parts, dtype=np.uint64)
        np.add.at(sums, (ngrams % np.uint64(parts)).astype(np.int64), mixed(ngrams))
        place = np.flatnonzero(sums)
        found.append(mixed(sums[place] ^ (place.astype(np.uint64) + np.uint64(c << 40)) * PRIME))
    return np.concatenate(found)


def block_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set one that stands for its group. Two sets of different groups are never linked."""
    n = len(sets)
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    _, columns = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group, done, row = np.arange(n), np.zeros(n, dtype=bool), np.zeros(columns.max() + 1, dtype=np.int32)
    while True:
        # A pair needs no product once either document had one, or both are in one group. The
        # smallest group goes first: what is left in the end is mostly one large group.
        left = np.flatnonzero(~done)
        members = np.bincount(group[left], minlength=n)
        if np.count_nonzero(members) < 2:
            break
        i = left[np.argmin(members[group[left]])] if done.any() else left[0]
        # Sizes of linked sets lie within this range.
        a, b = np.searchsorted(sizes, -(-percent * sizes[i] // 100)), np.searchsorted(sizes, 100 * sizes[i] // percent, side="right")
        own = columns[starts[i] : starts[i + 1]]
        row[own] = 1
        overlap = np.add.reduceat(row[columns[starts[a] : starts[b]]], starts[a:b] - starts[a])
        row[own] = 0
        linked = np.unique(group[a:b][100 * overlap >= percent * (sizes[i] + sizes[a:b] - overlap)])
        if len(linked) > 1:
            group[np.isin(group, linked)] = linked[0]
        done[i] = True
    found = np.empty(n, dtype=np.int64)
    found[order] = order[group]
    return found


def arrow_rows(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def likely_rows(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is in that of ``ids``, and some others: a filter ahead of a join.

    Each id sets one bit by its hash. The bits are sent to all tasks, and there are never more of them
    however many ids there are. So most rows that the join would drop aren't shuffled for it."""
    bit = F.pmod(F.xxhash64(column), F.lit(LOOKUP_BITS))
    words = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    found = rows.withColumn("bit", bit).join(F.broadcast(words), F.shiftright("bit", 6) == F.col("word"))
    return found.where(F.getbit("bits", (F.col("bit") % 64).cast("int")) == 1).select(rows.columns)


def linkable_sets(texts: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """The distinct sets that may be linked to another one: ``row_id, key, ngrams``, each from one of its rows.

    A set with more n-grams of its own than (100 - percent) % of its size is linked with nothing. Counting
    only the n-grams with the smallest hashes, twice that share of them, rules out nearly all such
    sets and no other.
    """
    own_share = (100 - percent) / 100
    smallest = np.uint64(min(2 * own_share, 1) * (2**64 - 2**12))

    def deal(batches):
        for batch in small_slices(batches):
            sets = [s for s in (ngram_set(text.as_py(), n) for text in batch["text"]) if len(s)]
            counts = [int(np.searchsorted(s, smallest)) for s in sets]
            keys = np.repeat(np.array([set_key(s) for s in sets], dtype=np.int64), counts)
            yield arrow_rows(ngram=pa.array(np.concatenate([np.zeros(0, np.uint64), *(s[:k] for s, k in zip(sets, counts))]).view(np.int64)), key=pa.array(keys))

    held = texts.select("text").mapInArrow(deal, "ngram long, key long").groupBy("ngram").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    own = held.where("key = last").groupBy("key").agg(F.count("*").alias("own"))
    distinct = rows.where("key is not null").groupBy("key", "n_ngrams").agg(F.min("row_id").alias("row_id"))
    chosen = distinct.join(own, "key", "left").where(F.coalesce("own", F.lit(0)) <= F.col("n_ngrams") * own_share).select("row_id", "key")
    # Written first, so that the shuffled n-grams are gone from disk before the texts are shuffled.
    chosen = staged(chosen, "linkable-keys")

    def sets_of(batches):
        for batch in small_slices(batches):
            sets = [ngram_set(text.as_py(), n) for text in batch["text"]]
            fits = pa.array([set_key(s) == k for s, k in zip(sets, batch["key"].to_pylist())])
            yield arrow_rows(row_id=batch["row_id"], key=batch["key"], ngrams=pa.array([s.tobytes() for s in sets], pa.binary())).filter(fits)

    return staged(likely_rows(texts, chosen, "row_id").join(chosen, "row_id").select("row_id", "key", "text").mapInArrow(sets_of, "row_id long, key long, ngrams binary"), "linkable-sets")


def linked_sets(docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id, text_key, n_ngrams, key`` and, for each key that is linked to another, the
    ``family`` they form."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    # Rows without an id are told apart by their text.
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text").withColumn("row_id", F.coalesce("doc_id", "text_key"))

    def describe(batches):
        for batch in small_slices(batches):
            sets = [ngram_set(text.as_py(), n) for text in batch["text"]]
            yield arrow_rows(**{c: batch[c] for c in ("doc_id", "text_key", "row_id")}, n_ngrams=pa.array(map(len, sets), pa.int64()), key=pa.array(map(set_key, sets), pa.int64()))

    rows = staged(texts.mapInArrow(describe, "doc_id long, text_key long, row_id long, n_ngrams long, key long"), "ngram-sets")
    sets = linkable_sets(texts, rows, n, percent)

    def deal(batches):
        for batch in small_slices(batches):
            parts = [set_parts(np.frombuffer(s.as_py(), dtype=np.uint64), percent) for s in batch["ngrams"]]
            keys = np.repeat(batch["key"].to_numpy(), [len(p) for p in parts])
            yield arrow_rows(part=pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)), key=pa.array(keys))

    # All sets of a part are linked to the least one. That is aggregated before the shuffle, and the join
    # reads files, so that Spark can split a part that very many sets have.
    parts = staged(sets.select("key", "ngrams").mapInArrow(deal, "part long, key long"), "set-parts")
    least = staged(parts.groupBy("part").agg(F.min("key").alias("other"), F.max("key").alias("last")).where("other < last").drop("last"), "least-keys")
    alike = staged(parts.join(least, "part").where("key <> other").select("key", "other").distinct(), "equal-parts")
    families = component_labels(alike, "key", "other", "family").withColumnRenamed("node", "key")
    members = staged(sets.join(families, "key"), "families")

    # A family of several blocks is compared block pair by block pair.
    blocks = members.groupBy("family").agg(F.ceil(F.sum(F.octet_length("ngrams") / 8) / BLOCK_NGRAMS).alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    cells = F.transform(others, lambda b: F.struct(F.least(b, own).alias("a"), F.greatest(b, own).alias("b")))
    matrix = members.join(blocks, "family").select("key", "family", F.explode(cells).alias("cell"), "ngrams").select("family", "cell.*", "key", "ngrams")

    def compare(batches):
        held: list[tuple[int, bytes]] = []
        current = None

        def groups():
            ids = np.array([i for i, _ in held], dtype=np.int64)
            group = block_groups([np.frombuffer(s, dtype=np.uint64) for _, s in held], percent)
            linked = group != np.arange(len(ids))
            return arrow_rows(key=pa.array(ids[linked]), other=pa.array(ids[group[linked]]))

        for batch in batches:
            for *cell, key, ngrams in zip(*(batch[c].to_pylist() for c in ("family", "a", "b", "key")), batch["ngrams"]):
                if cell != current and held:
                    yield groups()
                    held = []
                current = cell
                held.append((key, ngrams.as_py()))
        if held:
            yield groups()

    dealt = matrix.repartition("family", "a", "b").sortWithinPartitions("family", "a", "b", "key")
    links = staged(dealt.mapInArrow(compare, "key long, other long"), "ngram-links")
    return rows, component_labels(links, "key", "other", "family").withColumnRenamed("node", "key")


def row_groups(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """As :func:`ngram_groups`, with the ``text_key`` of each row, a hash of its text."""
    rows, linked = linked_sets(docs, n, percent)
    first = staged(rows.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first")).join(linked, "key", "left").select("key", "first", F.coalesce("family", "key").alias("family")), "set-groups")
    least = staged(first.groupBy("family").agg(F.min("first").alias("component_id"), F.count("*").alias("sets")).where("sets > 1").drop("sets"), "group-ids")
    named = first.join(least, "family", "left").select("key", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(staged(named, "named-sets"), "key", "left").select("doc_id", "text_key", F.col("n_ngrams").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def ngram_groups(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents linked by similar sets of word n-grams.

    Two documents are linked when 100 * (size of the intersection) >= ``percent`` * (size of the
    union). Returns one row per row of ``docs``: ``doc_id, n_shingles`` (size of its set) and
    ``component_id`` (the smallest ``doc_id`` reachable by links). Null and blank texts have an empty
    set and are linked with nothing. A row without ``doc_id`` takes part in links by its text, but
    never names a group. Further columns are ignored.
    """
    return row_groups(docs, n, percent).drop("text_key")


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group, with all their columns.

    A row goes only if its own text belongs to a group with a smaller id, even if other rows have its id.
    Rows without an id go if a document with one is in their group, and stay otherwise."""
    dropped = row_groups(docs, n, percent).where("component_id is not null and (doc_id is null or component_id < doc_id)")
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_text")).distinct()
    text_key = F.xxhash64(docs["text"].cast("string").cast("binary"))
    return docs.join(dropped, docs["doc_id"].cast("long").eqNullSafe(F.col("dropped_id")) & (text_key == F.col("dropped_text")), "left_anti")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their sets of four-word shingles."""
    return ngram_groups(table(spark, sf_dir, "documents"))

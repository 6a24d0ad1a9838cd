"""Find benchmark items in training documents, even with some words replaced.

Fixed masks pick five words out of a short window and ignore the others. A document window and an
item window whose picked words agree give the same hash, whatever the ignored words are. Around
each hit the item is laid over the document and the words that agree are counted. Hits of one item
that lie a few words apart from each other's alignment count together, so that an item is also found
by half, or with words put in or left out.

Documents are never shuffled. The benchmark is handed to the tasks in parts of at most ``max_words``
words each, one part after the other; a larger benchmark means more passes over the documents.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import WordTable, staged, table

WORDS = re.compile(r"\w+")

# 1: the word counts, 0: it may differ. Five words count in each.
MASKS = ("11111", "1101011", "110010101")

# Words this close to a hit count if they agree.
AROUND = 4

# So many words may be put in or left out between two parts of an item.
SHIFT = 5

# The filter of the seed table: so many bits of a hash say whether it can be there.
FILTER_BITS = 22

FOUND = "array<struct<item_id: long, first_word: long, n_words: long, n_equal: long, n_item_words: long>>"

word_hashes = WordTable(lambda word: xxhash.xxh64_intdigest(word))


def hashed_words(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of the text, in lower case."""
    words = WORDS.findall((text or "").lower())
    return np.fromiter(map(word_hashes.__getitem__, words), dtype=np.uint64, count=len(words))


def masked_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the picked words for every window of the mask's length."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, len(mask), dtype=np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            total = (total ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


class LeakFinder:
    """Looks for items, given by id and text."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, least_words: int):
        hashed = [(i, hashed_words(text)) for i, text in items]
        hashed = [(i, words) for i, words in hashed if len(words)]
        self.ids, self.items = [i for i, _ in hashed], [words for _, words in hashed]
        lengths = np.array([len(words) for words in self.items], dtype=np.int64)
        self.needed = np.where(lengths < 5, lengths, np.minimum(np.ceil(similarity * lengths - 1e-9), least_words)).astype(np.int64)
        # An item of fewer than five words is its own window.
        self.masks = [*MASKS, *("1" * n for n in range(1, 5) if n in lengths)]
        seeds = [(masked_hashes(words, mask), i) for i, words in enumerate(self.items) for mask in (MASKS if len(words) >= 5 else ["1" * len(words)])]
        hashes = np.concatenate([np.zeros(0, np.uint64)] + [h for h, _ in seeds])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.concatenate([np.zeros(0, np.int64)] + [np.full(len(h), i) for h, i in seeds])[order]
        self.at = np.concatenate([np.zeros(0, np.int64)] + [np.arange(len(h)) for h, _ in seeds])[order]
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Windows that agree, as rows of item, shift from item to document, place in the item and length."""
        found = [np.zeros((4, 0), np.int64)]
        for mask in self.masks:
            hashes = masked_hashes(words, mask)
            places = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
            first, end = (np.searchsorted(self.hashes, hashes[places], side) for side in ("left", "right"))
            n = end - first
            seeds = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append(np.stack([self.item[seeds], np.repeat(places, n) - self.at[seeds], self.at[seeds], np.full(len(seeds), len(mask))]))
        hits = np.concatenate(found, axis=1)
        return hits[:, np.lexsort(hits[1::-1])]

    def agreeing(self, words: np.ndarray, i: int, shift: int, hits: np.ndarray) -> np.ndarray:
        """Places in item ``i`` whose words agree with the shifted ones of the document, close to a hit."""
        item = self.items[i]
        around = AROUND if len(item) >= 5 else 0
        edges = np.zeros(len(item) + 1, dtype=np.int64)
        np.add.at(edges, np.maximum(hits[2] - around, 0), 1)
        np.add.at(edges, np.minimum(hits[2] + hits[3] + around, len(item)), -1)
        places = np.flatnonzero(np.cumsum(edges[:-1]))
        places = places[(places + shift >= 0) & (places + shift < len(words))]
        return places[item[places] == words[places + shift]]

    def overlaps(self, words: np.ndarray) -> list[dict]:
        """For each item found, the place where most of its words agree."""
        hits = self.hits(words)
        # No more words can agree than the windows and their surroundings have.
        most = np.bincount(hits[0], hits[3] + 2 * AROUND, len(self.items))
        hits = hits[:, (most >= self.needed)[hits[0]]]
        best: dict[int, dict] = {}
        near: list[tuple[int, int, np.ndarray]] = []
        cuts = np.flatnonzero(np.any(np.diff(hits[:2], axis=1) != 0, axis=0)) + 1
        for part in np.split(hits, cuts, axis=1) if hits.size else []:
            i, shift = int(part[0, 0]), int(part[1, 0])
            near = [x for x in near if x[0] == i and x[1] >= shift - SHIFT] + [(i, shift, self.agreeing(words, i, shift, part))]
            equal = len(near[0][2]) if len(near) == 1 else len(np.unique(np.concatenate([x[2] for x in near])))
            if equal >= self.needed[i] and equal > best.get(i, {"n_equal": 0})["n_equal"]:
                at = np.concatenate([places + moved for _, moved, places in near])
                first, last = int(at.min()), int(at.max())
                best[i] = {"item_id": self.ids[i], "first_word": first, "n_words": last - first + 1, "n_equal": equal, "n_item_words": len(self.items[i])}
        return list(best.values())


def leak_column(spark: SparkSession, benchmark: DataFrame, similarity: float, least_words: int) -> Column:
    """A column over ``text`` that holds which of the items are in it, and where."""
    shared = spark.sparkContext.broadcast([tuple(row) for row in benchmark.collect()])

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakFinder(shared.value, similarity, least_words)
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("item_id", "first_word", "n_words", "n_equal", "n_item_words")]))
        for texts in batches:
            yield pa.array([finder.overlaps(hashed_words(text.as_py())) for text in texts], type=kind)

    return found(F.col("text").cast("string"))


def benchmark_parts(benchmark: DataFrame, max_words: int) -> list[DataFrame]:
    """The items in parts of about ``max_words`` words at most."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(F.length("text") > 0).distinct()
    # A word and what parts it from the next take two characters at least, which bounds the words.
    n_parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (2 * max_words)
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == k) for k in range(n_parts)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = 13, max_words: int = 2_000_000) -> DataFrame:
    """Which documents hold which benchmark items, whole or in part.

    An item is found where ``least_words`` of its words agree, or the share ``similarity`` of them if
    that is less. Items of fewer than five words are found where all of them stand in a row.
    Returns ``doc_id, item_id, first_word`` (where in the document), ``n_words`` (of the overlap),
    ``n_equal`` and ``similarity`` (the share of the item's words that agree), one row per document
    and item. Texts are compared in lower case by their words alone. Null texts hold nothing; items
    that are null or have no words are found nowhere. Of rows with one ``doc_id`` or
    items with one ``item_id`` the best overlap counts, then the first. Further columns are ignored.
    """
    parts = benchmark_parts(benchmark, max_words)
    found = []
    for part in parts:
        leaks = docs.select("doc_id", F.explode(leak_column(docs.sparkSession, part, similarity, least_words)).alias("leak"))
        # Written at once, so that no task holds more than one part.
        found.append(staged(leaks, "leaks") if len(parts) > 1 else leaks)
    share = F.col("leak.n_equal") / F.col("leak.n_item_words")
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", F.col("leak.item_id").alias("item_id"))
        .agg(F.max(F.struct(share.alias("similarity"), (-F.col("leak.first_word")).alias("back"), "leak")).alias("best"))
        .select("doc_id", "item_id", "best.leak.first_word", "best.leak.n_words", "best.leak.n_equal", "best.similarity")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = 13, max_words: int = 2_000_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item as :func:`find_leaks` finds them.

    Items of fewer than five words drop nothing: clean documents hold such words too.
    """
    parts = benchmark_parts(benchmark, max_words)
    for part in parts:
        leaks = leak_column(docs.sparkSession, part, similarity, least_words)
        docs = docs.where(~F.exists(leaks, lambda leak: leak["n_item_words"] >= 5))
        docs = staged(docs, "without-leaks") if len(parts) > 1 else docs
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))

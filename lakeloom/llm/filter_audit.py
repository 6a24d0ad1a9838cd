"""Show what each of several document filters removes, in every order they could run in.

A table-driven automaton reads the UTF-8 bytes of a text once. It has two states, between words and within
one, and tells for each byte whether a word starts or ends there, and whether it is a capital, a symbol
or the first byte of a character. The words it marks go into a hash table that compares their bytes, so
that distinct words are counted exactly.

Which filters a document fails doesn't depend on their order. So documents are counted once, by part and
by the set of filters they fail, and the figures of all orders follow from these few counts.
"""

from __future__ import annotations

from itertools import permutations
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.llm.common import small_slices, table

BLANK = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#$%&*|"

WORD_START, WORD_END, CAPITAL, SYMBOL, CHARACTER = (1 << k for k in range(5))
MEASURES = ["words", "distinct_words", "characters", "capitals", "symbols"]


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """For every byte the state after it (1: within a word), and for every state and byte what it marks."""
    byte = np.arange(256)
    within = ~np.isin(byte, list(BLANK))
    marks = np.where((byte >= 65) & (byte <= 90), CAPITAL, 0) | np.where(np.isin(byte, list(SYMBOLS)), SYMBOL, 0)
    marks |= np.where(byte & 0xC0 != 0x80, CHARACTER, 0)
    return within.astype(np.uint8), np.stack([marks | np.where(within, WORD_START, 0), marks | np.where(within, 0, WORD_END)]).astype(np.uint8)


NEXT_STATE, MARKS = transducer()


def measure(texts: list[bytes]) -> np.ndarray:
    """The :data:`MEASURES` of each text, one row per text."""
    # The blank after each text ends its last word.
    joined = b"\n".join([*texts, b""])
    read = np.frombuffer(joined, dtype=np.uint8)
    state = np.concatenate([np.zeros(1, np.uint8), NEXT_STATE[read[:-1]]])
    marks = MARKS[state, read]
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])[:-1]
    starts, ends = np.flatnonzero(marks & WORD_START), np.flatnonzero(marks & WORD_END)
    cuts = np.append(np.searchsorted(starts, first), len(starts)).tolist()
    spans = list(map(slice, starts.tolist(), ends.tolist()))
    found = np.empty((len(texts), len(MEASURES)), dtype=np.int64)
    found[:, 0] = np.diff(cuts)
    found[:, 1] = [len(set(map(joined.__getitem__, spans[a:b]))) for a, b in zip(cuts, cuts[1:])]
    for k, mark in enumerate((CHARACTER, CAPITAL, SYMBOL)):
        found[:, 2 + k] = np.add.reduceat(marks & mark != 0, first, dtype=np.int64)
    found[:, 2] -= 1
    return found


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def text_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words, distinct words, characters, capitals (A to Z) and symbols of a text given as bytes."""
    for texts in batches:
        parts = [measure([t.as_py() for t in part["text"]]) for part in small_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], 256)]
        found = np.concatenate([np.empty((0, len(MEASURES)), np.int64), *parts])
        yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=MEASURES)


def default_filters(measured: str = "measured") -> dict[str, Column]:
    """Conditions under which a document fails: too short, repetitive, shouting, and full of markup."""
    m = F.col(measured)
    return {
        "A": m["words"] < 200,
        "B": 100 * m["distinct_words"] < 50 * m["words"],
        "C": 100 * m["capitals"] > 2 * m["characters"],
        "D": m["symbols"] > 0,
    }


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str) -> DataFrame:
    """Documents by ``part`` (their source) and ``failed`` (the letters of the filters they fail): how many
    there are (``n``), and how many of them are labelled ``good`` and ``toxic``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    measured = docs.select("doc_id", "part", F.xxhash64("text").alias("text_key"), F.xxhash64(F.lit(1), "text").alias("more_key"), text_measures("text").alias("measured"))
    failed = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in filters.items()])
    rows = measured.groupBy("text_key", "more_key", "doc_id", "part", failed.alias("failed")).agg(F.count("*").alias("n"))
    # The join also has the id as a key, so a text with very many copies is spread over all tasks.
    first = rows.where("doc_id is not null").groupBy("text_key", "more_key").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    rows = rows.join(first, ["text_key", "more_key", "doc_id"], "left")
    is_copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    kinds = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(kinds, "doc_id", "left").select("part", F.concat("failed", F.when(is_copy, copies).otherwise("")).alias("failed"), "n", *[F.when(F.col(c), F.col("n")).otherwise(0).alias(c) for c in ("good", "toxic")])
    return rows.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """What each filter removes from ``docs``, for every part of them and every order of the filters.

    ``filters`` gives each filter a letter and the condition under which a document fails it, over a
    struct ``measured`` with the :data:`MEASURES`; the filter ``copies`` is added to them and fails
    documents whose text a smaller ``doc_id`` has too. Returns a row per ``part``, ``filter_order`` and
    ``step`` with the documents that are ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail the
    filter, but went earlier), ``unique_fails`` (they fail this filter only), ``good_lost`` and
    ``toxic_lost`` (removed here and labelled so) and ``shapley`` (what the filter removes, summed over all orders).

    Null texts count as empty, a null ``source`` as an empty one. Rows that repeat an id and its text are
    no copies of each other, and rows without an id are never copies nor originals. A document with
    several labels has them all. Further columns are ignored; an empty table gives no rows.
    """
    filters = filters or default_filters()
    letters = "".join(filters) + copies
    counts = failure_counts(docs, labels, filters, copies)
    # A part has at most 2 ** len(letters) sets of failed filters.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = parts.select("part", "counts", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    steps = steps.withColumn("letter", F.expr("substr(filter_order, step, 1)")).withColumn("earlier", F.expr("substr(filter_order, 1, step - 1)"))

    def total(amount: str, condition: str = "true") -> Column:
        return F.expr(f"aggregate(filter(counts, c -> {condition}), 0L, (sum, c) -> sum + {amount})")

    fails, stays = "contains(c.failed, letter)", "translate(c.failed, earlier, '') = c.failed"
    n_orders = len(list(permutations(letters)))
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("c.n", f"{stays} and not {fails}").alias("kept"),
        total("c.n", f"{stays} and {fails}").alias("removed"),
        total("c.n", f"not {stays} and {fails}").alias("redundant"),
        total("c.n", "c.failed = letter").alias("unique_fails"),
        total("c.good", f"{stays} and {fails}").alias("good_lost"),
        total("c.toxic", f"{stays} and {fails}").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in equally many orders.
        total(f"c.n * ({n_orders} div length(c.failed))", fails).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each source of all documents, in all 120 orders."""
    return audit_filters(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


# The same figures from the definitions of the five filters, order by order.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT *, list_filter(string_split_regex(text, '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words,
        min(doc_id) OVER (PARTITION BY text) AS first_id
    FROM texts
), labelled AS (
    SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id
), failures AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, list_filter([
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) THEN 'C' END,
        CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > first_id THEN 'E' END
    ], lambda f: f IS NOT NULL) AS failed
    FROM words LEFT JOIN labelled USING (doc_id)
), sets AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failures GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
    SELECT [a.f, b.f, c.f, d.f, e.f] AS o
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT o, step::INTEGER AS step, o[step] AS f, o[:step - 1] AS earlier FROM orders, range(1, 6) t(step)
), results AS (
    SELECT part, array_to_string(o, '') AS filter_order, step, f,
        coalesce(sum(n) FILTER (NOT list_has_any(failed, earlier) AND NOT list_contains(failed, f)), 0)::BIGINT AS kept,
        coalesce(sum(n) FILTER (NOT list_has_any(failed, earlier) AND list_contains(failed, f)), 0)::BIGINT AS removed,
        coalesce(sum(n) FILTER (list_has_any(failed, earlier) AND list_contains(failed, f)), 0)::BIGINT AS redundant,
        coalesce(sum(n) FILTER (failed = [f]), 0)::BIGINT AS unique_fails,
        coalesce(sum(good) FILTER (NOT list_has_any(failed, earlier) AND list_contains(failed, f)), 0)::BIGINT AS good_lost,
        coalesce(sum(toxic) FILTER (NOT list_has_any(failed, earlier) AND list_contains(failed, f)), 0)::BIGINT AS toxic_lost
    FROM sets, steps GROUP BY ALL
)
SELECT * EXCLUDE (f), sum(removed) OVER (PARTITION BY part, f)::BIGINT AS shapley FROM results
"""

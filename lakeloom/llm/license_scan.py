"""Find licence notices in documents.

Two things are reported. *Phrases* are found where their words stand consecutively. *Notices* are
found by an exact set-similarity join: every block of a text that holds at least a given share of a
template's words. Blocks are the lines, and around each line break as many words on both sides as the
longest template has, since notices are often wrapped. Template words are ordered by how rare they are
in the corpus. A block that holds enough of a template must hold one of its few rarest words (prefix filter), must have enough words
(length filter), and must have enough of them from the first common word on (positional filter); only
the rest is compared word by word.

Everything runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import staged, table

# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A word, or a line break with all that parts it from the next word.
WORD_OR_BREAK = WORD + r"|\n[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"

PHRASES = {
    "mit": ("mit", "license"),
    "apache": ("apache", "license"),
    "gpl": ("general", "public", "license"),
}

# Notices in common use, each with its label.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "licensed under the gnu general public license version 2"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("reserved", "copyright all rights reserved"),
]


def words(text: Column) -> Column:
    """The words of a text in lower case. Only A to Z matter for the ASCII words looked for here."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def phrase_places(of: Column, phrases: dict[str, tuple[str, ...]]) -> Column:
    """Each place where a phrase starts, as (word number, label)."""

    def start(word: Column, i: Column) -> Column:
        follows = lambda phrase: reduce(lambda a, b: a & b, [F.get(of, i + k) == w for k, w in enumerate(phrase) if k], word == phrase[0])
        return F.filter(F.array(*[F.when(follows(p), F.struct(i.cast("long").alias("word"), F.lit(label).alias("label"))) for label, p in phrases.items()]), lambda x: x.isNotNull())

    return F.flatten(F.transform(of, start))


def around_breaks(text: Column, of: Column, reach: int) -> Column:
    """For each line break of a text with the words ``of``: up to ``reach`` words before and after it."""
    parts = F.regexp_extract_all(text, F.lit(WORD_OR_BREAK), F.lit(0))
    breaks = F.filter(F.transform(parts, lambda part, i: F.when(part.startswith("\n"), i)), lambda i: i.isNotNull())
    # Of the parts before a break, all but the earlier breaks are words.
    before = F.transform(breaks, lambda i, earlier: i - earlier)
    return F.transform(before, lambda n: F.slice(of, F.greatest(n - reach, F.lit(0)) + 1, F.least(n, F.lit(reach)) + reach))


def word_ranks(docs: DataFrame, of_interest: list[str]) -> dict[str, int]:
    """The given words by rank, from the one that the fewest documents hold."""
    held = docs.select(F.explode(F.array_intersect(words(F.col("text")), F.array(*map(F.lit, of_interest)))).alias("word"))
    n = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # one row for each given word
    return {w: k for k, w in enumerate(sorted(of_interest, key=lambda w: (n.get(w, 0), w)))}


def part_of(some: Column, more: Column) -> Column:
    """Whether a set is a smaller part of another."""
    return (F.size(some) < F.size(more)) & (F.size(F.array_except(some, more)) == 0)


def scan_licenses(docs: DataFrame, phrases: dict[str, tuple[str, ...]] = PHRASES, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.9) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns one row per row of ``docs``: ``doc_id, n_words, n_base`` (places of phrases),
    ``first_word, last_word`` (the first and last place's word number, or null), ``base_labels`` (of
    phrases), ``labels`` (of phrases and notices; both distinct, sorted and joined by commas, empty if
    there are none), ``score`` (the largest share of a notice found in a block, if it reaches
    ``containment``; 1 for documents with phrases; else 0). All notices in a block count, but for those whose
    words are all part of a longer one there and don't stand in a row anywhere. A null text counts as empty; repeated rows and null ids give a row each; further columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sets = [(label, sorted(set(text.split()))) for label, text in notices]
    rank = word_ranks(docs, sorted({w for _, ws in sets for w in ws}))
    templates = []
    for k, (label, ws) in enumerate(sets):
        ranks = sorted(rank[w] for w in ws)
        needed = -int(-containment * len(ranks) // 1)
        templates += [(k, label, ranks, needed, at, ranks[at]) for at in range(len(ranks) - needed + 1)]
    rare = sorted({t[-1] for t in templates})
    rare_words = F.array(*[F.lit(w) for w, r in rank.items() if r in set(rare)])
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    known = F.array(*map(F.lit, rank))

    # Blocks with one of the rarest words, as their number of words and the ranks of known ones.
    def block(of: Column) -> Column:
        return F.struct(F.size(F.array_distinct(of)).alias("n"), F.array_sort(F.transform(F.array_intersect(of, known), lambda w: ranks[w])).alias("ranks"))

    longest = max(len(text.split()) for _, text in notices)
    blocks = F.concat(F.transform(F.split("text", "\n"), words), around_breaks(F.col("text"), F.col("words"), longest))
    blocks = F.filter(F.transform(blocks, block), lambda x: F.arrays_overlap(x["ranks"], F.array(*map(F.lit, rare))))
    none = F.array().cast("array<struct<n: int, ranks: array<int>>>")
    in_a_row = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    whole = F.array_compact(F.array(*[F.when(F.contains(in_a_row, F.lit(f" {' '.join(text.split())} ")), F.lit(label)) for label, text in notices]))
    # The words of a document are made once, in a projection of their own.
    found = (
        docs.withColumn("words", words(F.col("text")))
        .select("doc_id", F.size("words").cast("long").alias("n_words"),
                F.when(F.arrays_overlap("words", F.array(*[F.lit(p[0]) for p in phrases.values()])), phrase_places(F.col("words"), phrases)).alias("places"),
                F.when(F.arrays_overlap("words", rare_words), blocks).otherwise(none).alias("blocks"),
                F.when(F.arrays_overlap("words", rare_words), whole).otherwise(F.array().cast("array<string>")).alias("whole"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    found = staged(found, "licence-blocks")
    prefixes = F.broadcast(spark.createDataFrame(templates, "notice int, label string, notice_ranks array<int>, needed int, at int, rank int"))  # a few rows a notice
    matches = (
        found.select("row", F.posexplode("blocks").alias("block", "held"))
        .select("row", "block", "held", F.posexplode("held.ranks").alias("place", "rank"))
        .join(prefixes, "rank")
        .where(F.col("held.n") >= F.col("needed"))
        .where(F.least(F.size("notice_ranks") - F.col("at"), F.size("held.ranks") - F.col("place")) >= F.col("needed"))
        .withColumn("common", F.array_intersect("held.ranks", "notice_ranks"))
        .where(F.size("common") >= F.col("needed"))
        .groupBy("row", "block")
        .agg(F.collect_set(F.struct("common", (F.size("common") / F.size("notice_ranks")).alias("share"), "label")).alias("all"))  # at most one a notice
        .select("row", F.explode(F.filter("all", lambda x: ~F.exists("all", lambda y: part_of(x["common"], y["common"])))).alias("notice"))
        .groupBy("row")
        .agg(F.collect_set("notice.label").alias("notice_labels"), F.max("notice.share").alias("share"))
    )
    base = F.coalesce(F.array_distinct(F.transform("places", lambda p: p["label"])), F.array().cast("array<string>"))
    return found.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["word"])).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(F.array_union(base, "whole"), F.coalesce("notice_labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.greatest(F.coalesce("share", F.lit(0.0)), F.when((F.size("places") > 0) | (F.size("whole") > 0), 1.0).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return scan_licenses(table(spark, sf_dir, "documents"))

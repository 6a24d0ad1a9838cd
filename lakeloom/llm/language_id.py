"""Tell the language of texts by their character n-grams.

Multinomial naive Bayes: each language has a probability for every n-gram of letters, and the most
likely language of a text is the one under which its n-grams are most probable. N-grams are hashed
to a fixed number of columns, so that the matrix of log-probabilities has a size known before any text
is read (languages times columns). It is broadcast, and numpy scores a batch of texts at once as
the product of their sparse n-gram counts with it.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import staged, table

NGRAMS = (1, 2, 3, 4)
BLANK = 32

# Characters that are looked at together.
SLICE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in order, and ``weights``: a row of log-probabilities for each hashed n-gram, with
    a column per language. ``priors``: the log-shares of the languages."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def folded_characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its small letter (a blank, if it isn't a letter or a mark on one), and whether it
    is a letter."""
    small, letter = np.full(0x110000, BLANK, dtype=np.uint32), np.zeros(0x110000, dtype=bool)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            small[code], letter[code] = ord(char.lower()[0]), True
        elif unicodedata.category(char)[0] == "M":
            small[code] = code
    return small, letter


def hashed_ngrams(texts: list[str], columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The columns of all n-grams of some texts, the number of the text each stands in, and which texts have
    letters. An n-gram may begin or end with a blank, but never holds one within."""
    small, is_letter = folded_characters()
    # Each text stands between blanks, so that none shares an n-gram with the next.
    codes = np.frombuffer((" " + "  ".join(texts) + " ").encode("utf-32-le"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    has_letter = np.bincount(owner[is_letter[codes]], minlength=len(texts)) > 0
    codes = small[codes]
    blank = codes == BLANK
    keep = ~blank | np.append(True, ~blank[:-1]) | np.append(~blank[1:], True)
    codes, owner, blank = codes[keep].astype(np.uint64), owner[keep], blank[keep]
    found, owners = [], []
    hashes = np.zeros(len(codes), dtype=np.uint64)
    whole = np.ones(len(codes), dtype=bool)
    for n in range(1, max(NGRAMS) + 1):
        size = len(codes) - n + 1
        if size < 1:
            break
        hashes = (hashes[:size] ^ codes[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        # No blank but for the first and the last character, and not blanks alone.
        whole = whole[:size] & ~blank[n - 2 : n - 2 + size] if n > 2 else whole[:size]
        if n in NGRAMS:
            chosen = np.flatnonzero(whole & ~(blank[:size] & blank[n - 1 :]) if n <= 2 else whole)
            found.append((hashes[chosen] >> np.uint64(32)) % np.uint64(columns))
            owners.append(owner[chosen])
    return np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64), np.concatenate([np.zeros(0, np.int64), *owners]), has_letter


def pieces_of(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about :data:`SLICE` characters together, and the number of the first one."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > SLICE:
            yield start, texts[start:k]
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def fit_languages(docs: DataFrame, per_language: int = 20_000, columns: int = 1 << 16, smoothing: float = 0.1) -> LanguageModel:
    """Learn from documents that have a ``lang``.

    All labelled documents are counted, and at most about ``per_language`` of each language, picked by a
    hash of their text, give its n-grams, so rare languages are learned from all they have. Without
    labelled documents the model knows no language.
    """
    labelled = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("lang is not null and text is not null")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((columns, 0), dtype=np.float32))
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / totals[lang]))])
    number = F.create_map(*[F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000
    sample = staged(labelled.where(chosen).select("text", number[F.col("lang")].alias("lang")), "language-sample")

    def count(batches):
        counts = np.zeros((len(languages), columns), dtype=np.int64)
        for batch in batches:
            texts, lang = batch["text"].to_pylist(), batch["lang"].to_numpy()
            for start, part in pieces_of(texts):
                found, owner, _ = hashed_ngrams(part, columns)
                np.add.at(counts.reshape(-1), lang[start + owner] * columns + found, 1)
        lang, column = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(column, pa.int32()), pa.array(counts[lang, column])], names=["lang", "ngram", "n"])

    # At most a row per language and column.
    seen = sample.mapInArrow(count, "lang int, ngram int, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((columns, len(languages)), smoothing)
    counts[seen["ngram"].to_numpy(), seen["lang"].to_numpy()] += seen["n"].to_numpy()
    priors = np.array([totals[lang] for lang in languages], dtype=float)
    return LanguageModel(languages, np.log(priors / priors.sum()), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def log_likelihoods(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The log-likelihood of each text under each language, and which texts have letters."""
    columns = len(model.weights)
    found, owner, has_letter = hashed_ngrams(texts, columns)
    # One entry for each text and n-gram in it, with its count: a sparse matrix, row by row.
    cells, counts = np.unique(owner * columns + found, return_counts=True)
    scores = np.tile(model.priors, (len(texts), 1))
    if len(cells):
        rows = cells // columns
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        scores[rows[first]] += np.add.reduceat(model.weights[cells % columns] * counts[:, None], first, axis=0, dtype=np.float64)
    return scores, has_letter


def language_of(spark: SparkSession, model: LanguageModel) -> Column:
    """A column over ``text``: its language ``lang`` and the probability ``score`` of that."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            langs, scores = [], []
            for _, part in pieces_of([t or "" for t in texts.to_pylist()]):
                if not model.languages:
                    langs += ["und"] * len(part)
                    scores += [0.0] * len(part)
                    continue
                likely, has_letter = log_likelihoods(part, model)
                best = likely.argmax(axis=1)
                share = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
                langs += [model.languages[k] if known else "und" for k, known in zip(best.tolist(), has_letter.tolist())]
                scores += np.where(has_letter, share, 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return predicted(F.col("text").cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang, score`` for every row: its most likely language and how likely that is, from 0 to 1.

    A text that is null or has no letter is ``und`` with a score of 0, and so is every text if the model
    knows no language. Of equally likely languages the first by name counts. Repeated rows and null
    ids give a row each; further columns are ignored.
    """
    return docs.select("doc_id", language_of(docs.sparkSession, model).alias("found")).select("doc_id", "found.*")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept for evaluation: never learn from it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents, learned from those that aren't held out."""
    docs = table(spark, sf_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("lang").alias("lang_pred"), "score")

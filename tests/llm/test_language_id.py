"""Language identification: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from lakeloom.llm.language_id import NGRAMS, document_languages, fit_languages, hashed_ngrams, identify_languages, log_likelihoods
from tests.llm.texts import doc_table, odd_rows

# Made-up sentences of three languages.
LABELLED = [(1, "the cat and the dog are in the house", "en"), (2, "der hund und die katze sind im haus", "de"), (3, "le chat et le chien sont dans la maison", "fr")]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(spark.createDataFrame(LABELLED * 3, "doc_id long, text string, lang string"))


def test_held_out_accuracy(spark, sf_small):
    folder = os.path.join(os.path.dirname(sf_small), "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null and text rlike '\\\\p{L}'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.min("score"), F.max("score"), F.count("*")).first()
    assert rows["right"] >= 0.98 and rows["min(score)"] > 0 and rows["max(score)"] <= 1 and rows["count(1)"] > 200


def test_ngrams_are_those_within_words():
    found, owner, has_letter = hashed_ngrams(["Ab, c", "", "12", "ÄB"], 1 << 30)
    expected = []
    for k, words in enumerate((["ab", "c"], [], [], ["äb"])):
        marked = [f" {w} " for w in words]
        expected += [k for w in marked for n in NGRAMS for a in range(len(w) - n + 1) if w[a : a + n].strip()]
    assert collections.Counter(owner.tolist()) == collections.Counter(expected)
    assert has_letter.tolist() == [True, False, False, True]
    # The same n-grams have the same columns, wherever they stand.
    assert set(hashed_ngrams(["c"], 1 << 30)[0].tolist()) < set(found.tolist())


def test_scores_equal_a_plain_sum(model):
    texts = ["the house", "", "Katze! Katze?"]
    scores, _ = log_likelihoods(texts, model)
    for text, row in zip(texts, scores):
        for k in range(3):
            plain = model.priors[k] + sum(float(model.weights[c, k]) for c in hashed_ngrams([text], len(model.weights))[0])
            assert math.isclose(plain, row[k], rel_tol=1e-5)


def test_odd_rows(spark, model):
    rows = odd_rows() + [(30, "und die katze"), (31, "123 !?"), (32, "中"), (33, "the " * 400_000)]
    found = identify_languages(doc_table(spark, rows), model).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[30]["lang"] == "de" and by_id[33]["lang"] == "en" and by_id[32]["lang"] in ("de", "en", "fr")
    for i in (2, 3, 4, 8, 31):
        assert (by_id[i]["lang"], by_id[i]["score"]) == ("und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {tuple(r) for r in identify_languages(docs, fit_languages(docs)).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert identify_languages(docs.limit(0), fit_languages(docs.limit(0))).count() == 0

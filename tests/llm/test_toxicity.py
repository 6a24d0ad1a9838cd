"""Toxic passages: segments against all intervals, and accuracy on documents never learned from.

"Toxic" words are made up for the test."""

from __future__ import annotations

import os
import random
import zlib

import pytest

from lakeloom.llm.toxicity import document_toxicity, fit_toxicity, maximal_segments, score_toxicity
from tests.llm.texts import doc_table, odd_rows, prose

TOXIC = ["grobnak", "vilfesh", "murdax", "snurgle"]


def brute_segments(values: list[float]) -> list[tuple[int, int]]:
    """The best interval, then the same on both sides of it."""
    def within(a, b):
        best = max(((sum(values[i : j + 1]), i - j, -i, i, j) for i in range(a, b) for j in range(i, b)), default=(0,))
        return [] if best[0] <= 1e-9 else within(a, best[3]) + [best[3:]] + within(best[4] + 1, b)

    return within(0, len(values))


@pytest.mark.parametrize("seed", range(20))
def test_segments_equal_a_search_of_all_intervals(seed):
    rng = random.Random(seed)
    values = [rng.choice([-0.5, -0.5, -0.5, rng.uniform(0.1, 2)]) for _ in range(40)]
    scored = [(k, v) for k, v in enumerate(values) if v > 0]
    assert [(a, b) for a, b, _ in maximal_segments(scored, -0.5)] == brute_segments(values)


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(3)
    texts, labels = {}, {}
    for i in range(900):
        toxic = i % 4 == 0
        middle = " ".join(rng.choice(TOXIC) for _ in range(5)) if toxic else ""
        texts[i], labels[i] = f"{prose(rng, rng.randrange(5, 300))} {middle} {prose(rng, rng.randrange(5, 300))}", int(toxic)
    docs = doc_table(spark, texts)
    known = spark.createDataFrame([(i, v, 1) for i, v in labels.items() if i < 600] + [(1, None, 0), (None, 1, 0), (5000, 1, 0)], "doc_id long, toxic int, text int")
    return docs, labels, fit_toxicity(docs, known)


def test_held_out_accuracy(fitted):
    docs, labels, model = fitted
    rows = score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert sum((r["score"] >= 0.3) == bool(labels[r["doc_id"]]) for r in rows) >= 0.98 * len(rows)


def test_clean_documents_have_no_passages(fitted):
    docs, labels, model = fitted
    rows = score_toxicity(docs, model).collect()
    assert all(bool(r["passages"]) == (r["score"] >= 0.3) for r in rows)
    assert sum(bool(r["passages"]) for r in rows if not labels[r["doc_id"]]) <= 0.02 * len(rows)


def test_stored_documents(spark, sf_small):
    folder = os.path.join(os.path.dirname(sf_small), "sf0.1")
    rows = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic is not null").select("doc_id", "held_out", "score", "predicted", "toxic").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    toxic, clean = ([r["score"] for r in rows if r["held_out"] and r["toxic"] == kind] for kind in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert wins >= 0.95 * len(toxic) * len(clean)
    assert sum(s >= 0.3 for s in toxic) >= 0.85 * len(toxic) and sum(s >= 0.3 for s in clean) <= 0.02 * len(clean)


def test_learns_words_from_few_toxic_documents(spark):
    rng = random.Random(7)
    toxic = {i: i % 20 == 0 for i in range(1000)}
    holds = {i: i % 100 != 0 if toxic[i] else i % 10 == 3 for i in toxic}  # 40 of 50 toxic and 100 of 950 clean ones
    docs = doc_table(spark, {i: f"{prose(rng, 30)} {'grobnak' if holds[i] else ''}" for i in toxic})
    labels = spark.createDataFrame([(i, int(v)) for i, v in toxic.items()], "doc_id long, toxic int")
    assert "grobnak" in fit_toxicity(docs, labels).words


def test_odd_rows(spark, fitted):
    rows = score_toxicity(doc_table(spark, odd_rows()), fitted[2]).collect()
    assert len(rows) == len(odd_rows())
    assert all(0 <= r["score"] < 0.3 and r["passages"] == [] for r in rows)


def test_nothing_to_learn_from(spark, fitted):
    docs = fitted[0]
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r["score"] < 0.01 and not r["passages"] for r in score_toxicity(docs.limit(3), model).collect())
    assert score_toxicity(docs.where("false"), model).count() == 0

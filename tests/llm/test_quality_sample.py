"""Importance resampling: likeness to the target, exact top-k and repeatable draws."""

from __future__ import annotations

import random

from lakeloom.llm.quality_sample import importance_sample, kth_largest
from tests.llm.texts import WORDS, doc_table, odd_rows


def test_draws_documents_like_the_good_ones(spark):
    rng = random.Random(9)
    half = len(WORDS) // 2
    rows = [(i, " ".join(rng.choice(WORDS[:half] if i % 2 else WORDS[half:]) for _ in range(40))) for i in range(600)]
    docs = doc_table(spark, rows)
    drawn = [r["doc_id"] for r in importance_sample(docs, docs.where("doc_id % 2 = 1 and doc_id < 200"), 0.4).collect()]
    assert len(drawn) == 240
    assert sum(i % 2 for i in drawn) >= 235
    again = [r["doc_id"] for r in importance_sample(docs.repartition(3), docs.where("doc_id % 2 = 1 and doc_id < 200"), 0.4).collect()]
    assert sorted(again) == sorted(drawn)


def test_kth_largest_equals_sorting(spark):
    rng = random.Random(1)
    values = [rng.choice([rng.gauss(0, 1), 0.5, 1e9, -3.0]) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 130, 250, 499, 500):
        assert kth_largest(rows, "v", k) == sorted(values, reverse=True)[k - 1]


def test_odd_rows_and_empty_tables(spark):
    docs = doc_table(spark, odd_rows())
    assert importance_sample(docs, docs, 1.0).count() == len(odd_rows())
    assert importance_sample(docs, docs.where("false"), 0.0).count() == 0
    assert importance_sample(docs.where("false"), docs, 0.5).count() == 0

"""Groups of similar n-gram sets against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from lakeloom.llm import ngram_join
from lakeloom.llm.common import staged
from lakeloom.llm.ngram_join import likely_rows, ngram_groups, one_per_group
from tests.llm.test_common import shuffle_files
from tests.llm.texts import doc_table, odd_rows, prose


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def groups(rows, n: int, percent: int) -> list[tuple]:
    sets = [shingles(text, n) for _, text in rows]
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    first: dict[int, int] = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            first[root(k)] = min(first.get(root(k), doc_id), doc_id)
    return sorted(((i, len(sets[k]), first.get(root(k)) if sets[k] else i) for k, (i, _) in enumerate(rows)), key=str)


def got(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select("doc_id", "n_shingles", "component_id").collect()), key=str)


def edited(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(rng.randrange(1 + len(words) // 25)):
        words[rng.randrange(len(words))] = rng.choice(["new", "Other", "È"])
    return " ".join(words[rng.randrange(3) :])


@pytest.mark.parametrize(("seed", "n", "percent"), [(0, 4, 85), (1, 4, 85), (2, 5, 80), (3, 1, 50)])
def test_equals_comparing_all_pairs(spark, seed, n, percent):
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([1, 2, 4, 8, 30, 100, 400])) for _ in range(40)]
    for _ in range(160):
        texts.append(edited(rng, rng.choice(texts)))
    rows = list(zip(rng.sample(range(5000), len(texts)), texts))
    assert got(ngram_groups(doc_table(spark, rows).repartition(4), n, percent)) == groups(rows, n, percent)


def test_odd_rows(spark):
    assert got(ngram_groups(doc_table(spark, odd_rows()))) == groups(odd_rows(), 4, 85)


def test_empty_table(spark):
    assert ngram_groups(doc_table(spark, {1: "x"}).where("false")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = prose(random.Random(4), 100)
    docs = doc_table(spark, {5: text, 3: text + " more", 8: text, 9: None, 10: None, 11: "alone"})
    kept = one_per_group(docs)
    assert {r["doc_id"] for r in kept.collect()} == {3, 9, 10, 11}
    assert sorted(kept.columns) == sorted(docs.columns)


def test_rows_without_an_id_link_others(spark):
    words = prose(random.Random(6), 400).split()
    texts = [" ".join(words[k : k + 300]) for k in (0, 12, 24)]
    rows = [(7, texts[0]), (None, texts[1]), (None, texts[1]), (9, texts[2]), (None, "x y z"), (None, "x y z")]
    assert groups([rows[0], rows[3]], 5, 90) != groups(rows, 5, 90)
    assert got(ngram_groups(doc_table(spark, rows), 5, 90)) == groups(rows, 5, 90)


def test_a_unique_text_stays_whatever_its_id(spark):
    rng = random.Random(9)
    text = prose(rng, 100)
    rows = [(1, text), (5, text + " more"), (5, prose(rng, 80)), (5, None), (None, text), (None, "alone"), (None, None)]
    kept = sorted(((r["doc_id"], r["text"]) for r in one_per_group(doc_table(spark, rows)).collect()), key=str)
    assert kept == sorted([rows[0], *rows[2:4], *rows[5:]], key=str)


def test_a_part_that_very_many_sets_have_is_one_group(spark):
    rng = random.Random(2)
    text = prose(rng, 120)
    rows = [(i, text + f" {i} end") for i in range(10, 3_000)]
    assert {r["component_id"] for r in ngram_groups(doc_table(spark, rows)).collect()} == {10}


def test_texts_that_are_linked_with_nothing_are_not_shuffled(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(300)) for _ in range(400)]
    rows = list(enumerate([*texts, *(text + " end" for text in texts[:20])]))
    shuffled = {}

    def measured(df, label):
        before = shuffle_files(spark)
        df.write.format("noop").mode("overwrite").save()
        shuffled[label] = sum(file.stat().st_size for file in shuffle_files(spark) - before)
        return staged(df, label)

    monkeypatch.setattr(ngram_join, "staged", measured)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    configured = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        found = got(ngram_groups(doc_table(spark, rows)))
    finally:
        spark.conf.set(setting, configured)
    assert found == sorted(((i, len(shingles(text, 4)), i if i < 400 else i - 400) for i, text in rows), key=str)
    assert 0 < shuffled["linkable-sets"] < 0.3 * sum(len(text) for _, text in rows)


def test_no_row_to_look_up_is_missed(spark):
    rows = spark.range(-50_000, 50_000).selectExpr("id * 7919 AS id", "id AS n")
    ids = rows.where("n % 10 = 0").select("id")
    found = {r["n"] for r in likely_rows(rows, ids.union(ids), "id").collect()}
    assert found >= set(range(-50_000, 50_000, 10))
    assert len(found) < 11_000

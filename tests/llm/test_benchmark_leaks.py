"""Benchmark items in documents, whole and with replaced words."""

from __future__ import annotations

import random
import re

from lakeloom.llm.benchmark_leaks import AROUND, MASKS, SHIFT, find_leaks, without_leaks
from tests.llm.texts import doc_table, odd_rows, prose


def test_finds_items_with_replaced_words_and_no_others(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, rng.randrange(12, 40))) for i in range(60)]
    rows, expected = [], set()
    for doc_id in range(300):
        text = prose(rng, rng.randrange(400))
        if doc_id % 3 == 0:
            item_id, item = rng.choice(items)
            words = item.split()
            for k in rng.sample(range(len(words)), len(words) * (doc_id % 4) // 20):
                words[k] = "changed"
            text = f"{text} {' '.join(words).upper()}, {prose(rng, 20)}"
            expected.add((doc_id, item_id))
        rows.append((doc_id, text))
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items] + [(None, None, 1), (70, None, 1), (71, "", 1), (72, "short item", 1)], "item_id long, text string, doc_id int")
    docs = doc_table(spark, rows)
    found = find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert len(found) == len(expected)
    kept = without_leaks(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in expected}


def most_equal(item: list[str], words: list[str]) -> int:
    """The words of an item that agree close to a window of a mask, over all places of the document."""
    masks, around = (MASKS, AROUND) if len(item) >= 5 else (["1" * len(item)], 0)
    held = {}
    for shift in range(-len(item), len(words)):
        equal = [0 <= k + shift < len(words) and word == words[k + shift] for k, word in enumerate(item)]
        close = set()
        for mask in masks:
            for at in range(max(0, -shift), min(len(item), len(words) - shift) - len(mask) + 1):
                if all(equal[at + k] for k, bit in enumerate(mask) if bit == "1"):
                    close.update(range(at - around, at + len(mask) + around))
        held[shift] = {k for k, same in enumerate(equal) if same and k in close}
    return max(len(set().union(*(held.get(s, set()) for s in range(shift, shift + SHIFT + 1)))) for shift in held)


def test_equals_a_comparison_at_every_place(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, rng.choice([1, 2, 4, 5, 9, 14, 30, 100]))) for i in range(25)]
    rows = []
    for doc_id in range(60):
        words = prose(rng, rng.randrange(40)).split()
        for _ in range(rng.randrange(3)):
            quote = rng.choice(items)[1].split()
            a, b = sorted(rng.choices(range(len(quote) + 1), k=2))
            quote = rng.choice([quote, quote[a:b], quote[:a] + quote[b:], quote[:a] + ["new"] * rng.randrange(8) + quote[a:]])
            words += [word if rng.random() < 0.9 else "other" for word in quote] + prose(rng, 5).split()
        rows.append((doc_id, " ".join(words)))
    expected = {}
    for item_id, item in items:
        item = item.split()
        needed = len(item) if len(item) < 5 else min(0.8 * len(item), 13)
        for doc_id, text in rows:
            n = most_equal(item, re.findall(r"\w+", text))
            if n >= needed:
                expected[doc_id, item_id] = n
    docs, benchmark = doc_table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    for max_words in (1_000_000, 1_000):
        found = find_leaks(docs, benchmark, max_words=max_words).collect()
        assert {(r["doc_id"], r["item_id"]): r["n_equal"] for r in found} == expected
        long = {doc_id for doc_id, item_id in expected if len(items[item_id][1].split()) >= 5}
        assert {r["doc_id"] for r in without_leaks(docs, benchmark, max_words=max_words).collect()} == {i for i, _ in rows} - long


def test_finds_parts_of_an_item_and_items_with_a_word_put_in_or_left_out(spark):
    item = prose(random.Random(1), 100).split()
    texts = {1: item, 2: item[:50], 3: item[:50] + ["new"] + item[50:], 4: item[:50] + item[51:], 5: item[20:30], 6: item[::-1]}
    found = find_leaks(doc_table(spark, {i: " ".join(words) for i, words in texts.items()}), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"]: (r["first_word"], r["n_words"], r["n_equal"]) for r in found.collect()} == {1: (0, 100, 100), 2: (0, 50, 50), 3: (0, 101, 100), 4: (0, 99, 99)}


def test_odd_rows_and_empty_tables(spark):
    docs = doc_table(spark, odd_rows())
    benchmark = spark.createDataFrame([(1, odd_rows()[1][1]), (1, odd_rows()[1][1])], "item_id long, text string")
    assert {r["doc_id"] for r in find_leaks(docs, benchmark).collect()} == {None, 1, 5}
    assert find_leaks(docs.where("false"), benchmark).count() == 0
    assert without_leaks(docs, benchmark.where("false")).count() == len(odd_rows())

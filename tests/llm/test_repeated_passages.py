"""Removal of repeated passages against a version that compares all strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from lakeloom.llm.repeated_passages import PACKED, remove_repeats, repeat_digests, repeated_pieces, without_repeats
from tests.llm.texts import doc_table, odd_rows, prose


def removed_spans(rows: list[tuple[int | None, str | None]], least: int) -> list[tuple]:
    """For each row the spans covered by a string that starts in a document with a smaller id."""
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - least + 1) if doc_id is not None else ():
            window = raw[k : k + least]
            first[window] = min(first.get(window, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        raw, spans = (text or "").encode(), []
        for k in range(len(raw) - least + 1) if doc_id is not None else ():
            if first[raw[k : k + least]] < doc_id:
                if spans and k <= spans[-1][1]:
                    spans[-1][1] = k + least
                else:
                    spans.append([k, k + least])
        found.append((doc_id, raw, tuple(map(tuple, spans))))
    return found


def got(df) -> list[tuple]:
    return [(r["doc_id"], bytes(r["text"]), tuple((s["start"], s["end"]) for s in r["spans"])) for r in df.collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@pytest.mark.parametrize("seed", range(3))
def test_equals_comparing_all_strings(spark, seed):
    rng = random.Random(seed)
    shared = [prose(rng, n) for n in (6, 9, 10, 14, 40, 200)] + ["ab" * 60, "z" * 130]
    rows = []
    for doc_id in rng.sample(range(1000), 120):
        parts = [rng.choice(shared)[rng.randrange(8) :] if rng.random() < 0.6 else prose(rng, rng.randrange(30)) for _ in range(rng.randrange(6))]
        rows.append((doc_id, rng.choice([" ", "", "é"]).join(parts)))
    assert in_order(got(remove_repeats(doc_table(spark, rows).repartition(5)))) == in_order(removed_spans(rows, 50))


def test_common_phrase_in_ever_new_surroundings(spark):
    rng = random.Random(9)
    phrase, longer = "a phrase that very many texts hold", prose(rng, 12)
    rows = [(i, f"{prose(rng, 8)} {longer if i % 9 == 0 else phrase} {prose(rng, 8)}") for i in range(300)]
    rows += [(400 + i, rows[i][1][i % 7 :]) for i in range(0, 300, 11)]
    assert in_order(got(remove_repeats(doc_table(spark, rows), together=20))) == in_order(removed_spans(rows, 50))


def test_pieces_of_a_crowded_seed_are_not_compared_in_one_task():
    rows = np.zeros(130, dtype=PACKED)
    rows["seed"], rows["content"] = np.repeat([1, 2], [100, 30]), np.arange(130)
    whole, compared, crowded = repeated_pieces(rows, np.arange(130), np.arange(130), together=50)
    assert (len(whole), len(compared), len(crowded)) == (0, 30, 100)


def test_odd_rows(spark):
    assert in_order(got(remove_repeats(doc_table(spark, odd_rows())))) == in_order(removed_spans(odd_rows(), 50))


def test_empty_table(spark):
    assert remove_repeats(doc_table(spark, {1: "x"}).where("false")).count() == 0


def test_rest_keeps_all_columns(spark):
    text = prose(random.Random(1), 30)
    docs = doc_table(spark, {1: text, 2: "new " + text + " end", 3: None})
    rest = without_repeats(docs)
    assert rest.schema == docs.schema
    assert {r["doc_id"]: r["text"] for r in rest.collect()} == {1: text, 2: "new  end", 3: None}


def test_digests(spark, tmp_path):
    rng = random.Random(4)
    shared = [prose(rng, 20) for _ in range(4)]
    rows = [(i, " ".join([prose(rng, 5), rng.choice(shared), prose(rng, 3), rng.choice(shared)])) for i in range(40)] + [(90, None), (91, "é" * 60), (92, "é" * 60)]
    doc_table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, raw, spans in removed_spans(rows, 50):
        kept = bytes(b for k, b in enumerate(raw) if not any(start <= k < end for start, end in spans))
        expected.append((doc_id, len(raw), len(raw) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
    assert sorted(tuple(r) for r in repeat_digests(spark, str(tmp_path)).collect()) == sorted(expected)


def test_only_the_text_with_the_repeat_is_cut(spark):
    text, other = (prose(random.Random(k), 30) for k in (1, 2))
    rest = without_repeats(doc_table(spark, [(1, text), (5, text), (5, other), (None, text)]))
    assert sorted(((r["doc_id"], r["text"]) for r in rest.collect()), key=str) == sorted([(1, text), (5, ""), (5, other), (None, text)], key=str)

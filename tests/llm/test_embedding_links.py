"""Links between vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lakeloom.llm import embedding_links
from lakeloom.llm.embedding_links import CodeTables, link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id int, key int, copies int"


def made_vectors(seed: int, n: int, dims: int = 32) -> list[tuple]:
    """Clusters of near-duplicates, exact copies among them, with three labels."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 6, dims))
    rows = centres[rng.integers(len(centres), size=n)] + rng.normal(size=(n, dims)) * rng.choice([0.0, 0.1, 0.2, 0.4], size=(n, 1))
    return [(int(i), row.astype(np.float32).tolist(), int(rng.integers(3))) for i, row in zip(rng.permutation(10 * n)[:n], rows)]


def all_pairs(rows, threshold: float) -> dict[int, tuple[int, int]]:
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], dtype=np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (vectors @ vectors.T >= threshold) & (label[:, None] == label)
    np.fill_diagonal(linked, True)
    least = ids.copy()
    for _ in range(len(rows)):
        after = np.where(linked, least, ids.max() + 1).min(axis=1)
        if (after == least).all():
            break
        least = after
    return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), least)}


@pytest.mark.parametrize("block", [4096, 7])
def test_recall_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", block)
    rows = made_vectors(block, 900)
    expected = all_pairs(rows, 0.93)
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[i]["n_links"] <= n for i, (n, _) in expected.items())
    assert sum(r["n_links"] for r in got.values()) >= 0.97 * sum(n for n, _ in expected.values())
    assert sum(got[i]["component_id"] == c for i, (_, c) in expected.items()) >= 0.97 * len(rows)
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_vectors_that_share_a_mean_spread_over_the_buckets(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (np.array(v) + 1.2).tolist(), 1) for i, v, _ in made_vectors(4, 20_000)]
    vectors = np.array([v for _, v, _ in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.linalg.norm(vectors.mean(axis=0)) > 0.7
    tables = CodeTables(vectors[rng.permutation(len(vectors))[:5_000]], len(vectors), 0.93, 0.01)
    assert max(np.unique(keys, return_counts=True)[1].max() for keys in tables.keys(vectors).T) < 6 * len(vectors) / 2**tables.width
    expected = sum(int((vectors[k : k + 1000] @ vectors.T >= 0.93).sum()) - 1000 for k in range(0, len(vectors), 1000))
    found = link_vectors(spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)).agg({"n_links": "sum"}).first()[0]
    assert 0.97 * expected <= found <= expected


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0], 1),
            (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (11, [1.0, 0.0, 0.0], 1), (None, [0.0, 1.0], 1)]
    frame = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)
    got = sorted((tuple(r) for r in link_vectors(frame).collect()), key=str)
    expected = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)] + [(i, 0, i, True) for i in (*range(3, 12), None)]
    assert got == sorted(expected, key=str)
    assert link_vectors(frame.where("false")).count() == 0
    assert link_vectors(frame.where("vec_id = 5")).count() == 1

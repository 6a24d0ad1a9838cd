"""Packing: an exact round trip through an independent tokenizer, and how full sequences are."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from lakeloom.llm.packing import pack_documents, packing_plan, read_vocabulary
from tests.llm.texts import doc_table, odd_rows, prose


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabulary()


def check(packed, rows, vocabulary: bytes, size: int) -> int:
    """Every token of every row is in its place; returns the number of sequences."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    pieces = packed.collect()
    expected = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        first = len(ids) % size or size
        for piece, start in enumerate([0, *range(first, len(ids), size)]):
            part = ids[start : first if piece == 0 else start + size]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((tuple(r)[:5] for r in pieces), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def best_fit_decreasing(lengths: list[int], size: int) -> int:
    """How many sequences plain best fit needs, longest piece first."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(size - length)
    return len(rooms)


def test_round_trip(spark, vocabulary):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.choice([3, 20, 90, 300, 700]))) for i in range(400)] + [(900, "tabs\t\tand  spaces   \n\n 12345 it's ÄÖ 中文 🙂"), (901, "see <|endoftext|> here<|endoftext|><|endoftext|>\n<|endoftext")]  # made up, with an added token
    n = check(pack_documents(doc_table(spark, rows).repartition(4), vocabulary), rows, vocabulary, 1024)
    lengths = [r["length"] for r in pack_documents(doc_table(spark, rows), vocabulary).collect()]
    assert n <= best_fit_decreasing(lengths, 1024)


def test_odd_rows(spark, vocabulary):
    check(pack_documents(doc_table(spark, odd_rows()), vocabulary, max_tokens=100), odd_rows(), vocabulary, 100)


def test_empty_table(spark, vocabulary):
    packed = pack_documents(doc_table(spark, {1: "x"}).where("false"), vocabulary)
    assert packed.count() == 0
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def test_many_short_pieces_fill_the_open_sequences():
    histogram = np.zeros(1025, dtype=np.int64)
    histogram[[624, 100]] = 1000, 4000
    assert sum(count for _, count in packing_plan(histogram)) == 1000


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_up_the_histogram(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(0, rng.poisson(rng.choice([0.2, 5, 300], size=64)))
    used = np.zeros_like(histogram)
    for pattern, count in packing_plan(histogram):
        assert sum(pattern) <= 64
        np.add.at(used, list(pattern), count)
    assert (used == histogram).all()


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_white_space(spark, vocabulary, blank):
    rows = [(1, "one" + blank * 2_000_000 + "word"), (2, "short")]
    check(pack_documents(doc_table(spark, rows), vocabulary, 1024), rows, vocabulary, 1024)

"""Piece counts against cutting off the longest piece again and again."""

from __future__ import annotations

import os
import random

import pytest

from lakeloom.llm.packing import read_vocabulary
from lakeloom.llm.token_counts import WORDS, PieceCounter, count_tokens, piece_counts
from tests.llm.texts import doc_table, odd_rows


def greedy(word: bytes, pieces: set[bytes], longest: int) -> int:
    n = at = 0
    while at < len(word):
        at += next(k for k in range(min(longest, len(word) - at), 0, -1) if word[at : at + k] in pieces)
        n += 1
    return n


@pytest.mark.parametrize("seed", range(5))
def test_counts_equal_greedy_matching(seed):
    rng = random.Random(seed)
    pieces = {bytes([b]) for b in range(256)} | {bytes(rng.choices(b"abc", k=rng.randrange(2, 8))) for _ in range(60)}
    counter = PieceCounter(pieces)
    for _ in range(500):
        word = bytes(rng.choices(b"abcd", k=rng.randrange(40)))
        assert counter.count(word) == greedy(word, pieces, 8)


def test_a_vocabulary_needs_all_bytes():
    with pytest.raises(ValueError):
        PieceCounter([b"a", b"b"])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_odd_rows_and_empty_table(spark):
    vocabulary = read_vocabulary()
    pieces = piece_counts(vocabulary)
    rows = count_tokens(doc_table(spark, odd_rows()), vocabulary).collect()
    words = [(i, WORDS.findall(text or "")) for i, text in odd_rows()]
    assert sorted(map(tuple, rows), key=str) == sorted(((i, len(w), sum(pieces[x] for x in w)) for i, w in words), key=str)
    assert count_tokens(doc_table(spark, odd_rows()).where("false"), vocabulary).count() == 0

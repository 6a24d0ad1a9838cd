"""Small made-up texts for the tests, and tables of them with odd rows."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ka", "le", "mi", "no", "ru") for b in ("dan", "mer", "tis", "pol", "sun", "rig", "vek", "lom")]

# Columns that clash with names used inside the operators.
SCHEMA = "doc_id long, text string, key string, label int, row int, words string, seed int, length int, spans int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def doc_table(spark, texts: dict | list):
    """A table of ``{doc_id: text}`` or ``[(doc_id, text)]`` with further columns."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", 1, 2, "y", 3, 4, 5) for i, t in rows], SCHEMA)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Null ids and texts, empty and blank texts, repeated rows and ids, a very long text."""
    rng = random.Random(5)
    text = prose(rng, 60)
    return [(None, None), (None, text), (1, text), (1, text), (2, None), (3, ""), (4, " \n\t "), (5, text), (5, prose(rng, 40)), (6, "é" * 70), (7, prose(rng, 60_000)), (8, "\x00"), (9, "a" * 5_000), (10, "one")]

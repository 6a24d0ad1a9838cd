"""Conversation repair against a search through all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from lakeloom.llm.conversation_repair import plan_repairs, repair_plan, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, part int, audit string"


def all_edits(rows: list[tuple[str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits of (initial, fault) rows, then the first in the alphabet, by trying them in that order."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, k, roles = heapq.heappop(queue)
        state = (k, roles[-1:])
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, roles
        if state in seen:
            continue
        seen.add(state)
        moves = [("I", 3, k, r) for r in "ua"]
        if k < len(rows):
            role, fault = rows[k]
            extra = 3 if fault == "truncated" else 0
            moves.append(("D", 4, k + 1, ""))
            if fault in (None, "truncated"):
                moves += [("K", extra, k + 1, role)] + [("R", 3 + extra, k + 1, r) for r in "ua"]
        for letter, price, to, added in moves:
            if re.fullmatch("s?(ua)*u?", roles + added):
                heapq.heappush(queue, (cost + price, letters + letter, to, roles + added))
    raise AssertionError("no edits found")


def test_edits_equal_a_full_search():
    rng = random.Random(3)
    code = {"s": 1, "u": 2, "a": 3, "x": 0, None: 0, "truncated": 4, "blank": 8}
    for size in [0, 1, 2, 3, 4, 5, 7, 12, 40] * 60:
        rows = [(rng.choice("suuaax"), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(size)]
        assert repair_plan(bytes(code[r] + code[f] for r, f in rows)) == all_edits(rows)[:2], rows


def plain_report(turns: list[tuple]) -> tuple:
    """The faults, edits and checksum of one conversation, from their definitions."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    rows, seen = [], set()
    for _, role, text in turns:
        ending = text.rstrip(" \t\n\x0b\x0c\r")
        rows.append((role[:1] or "?", "blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending[-1] not in ".!?" else None))
        seen.add((role, text))
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, letters, roles = all_edits(rows)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    repaired, k, names, roles = [], 0, {"u": "user", "a": "assistant"}, iter(roles)
    for letter in letters:
        if letter != "D":
            initial = next(roles)
            repaired.append((turns[k][1] if letter == "K" else names[initial]) + ":" + ("" if letter == "I" else turns[k][2]))
        k += letter != "I"
    return (gaps, *[sum(f == kind for _, f in rows) for kind in ("blank", "duplicate", "truncated")], illegal, cost, letters, hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def test_report_equals_its_definition(spark):
    rng = random.Random(8)
    texts = ["Hello there.", "Why?", "Well, I", "", " \n", None, "Fine! \t", "é", "\xa0"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "assistant", "user", "tool", "", None]), rng.choice(texts), 5, "x") for c in range(150) for _ in range(rng.choice([1, 2, 3, 5, 9]))]
    rows += [(500, t, ("user", "assistant")[t % 2], f"Turn {t}.", 5, "x") for t in range(3_000)]
    rows += [(None, 1, "user", "Hello there.", 5, "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r[0]: tuple(r[1:]) for r in repair_report(turns, spark.createDataFrame([(0,), (900,), (None,)], "conv_id long")).collect()}
    expected = {c: plain_report([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows} - {None}}
    expected[900] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == expected


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", 0, ""), (1, 1, "user", "Are you there?", 0, ""), (1, 3, "assistant", "Yes.", 0, ""), (2, 0, "assistant", " ", 0, "")], SCHEMA)
    plans = plan_repairs(turns)
    assert {r["conv_id"]: (r["gaps"], r["cost"], r["audit"]) for r in plans.collect()} == {1: (1, 3, "KIKK"), 2: (0, 4, "D")}
    rows = sorted(tuple(r) for r in repaired_turns(turns, plans).collect())
    assert rows == [(1, 0, "user", "Hi."), (1, 1, "assistant", ""), (1, 2, "user", "Are you there?"), (1, 3, "assistant", "Yes.")]


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

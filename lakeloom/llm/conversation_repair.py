"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in
alternation, the assistant's last. Turns can be kept, given another role, deleted or inserted. What may follow
depends only on which of four states the conversation is in: at its start, after the system, after a user
or after the assistant. So the cost of the best edits is a vector of four numbers.

The edits themselves are found by divide and conquer, in memory that doesn't grow with the turns but for one
byte each: one vector is carried forward through the first half of a conversation, another back
through the second half. Where they meet, their least sum tells in which state the best edits cross
the middle, and both halves are solved alike. If several crossings cost the same, the one whose edits come
first in the alphabet is taken.

Texts don't pass through that search. Spark sorts the turns of each conversation, tasks read them as a
stream, and the edits found are applied to a second stream.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import staged

START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)}

# The state after a turn that is inserted or given a new role, by the state before it.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}

DELETE, INSERT, RELABEL, CUT_OFF = 4, 3, 3, 3
NEVER = 1 << 40

# A turn's byte: its role's state (0 for an unknown role), plus one of these.
SOUND, TRUNCATED, REMOVED = 0, 4, 8

# What may still be inserted after the last turn.
AT_END = (0, 2 * INSERT, INSERT, 0)

BLANKS = " \t\n\x0b\x0c\r"


@lru_cache(maxsize=None)
def turn_edits(turn: int) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each state before a turn, what can be done with it, in the order of the letters: letter, state after it, cost."""
    role, fault = turn & 3, turn & ~3
    extra = CUT_OFF if fault == TRUNCATED else 0
    found = []
    for state in range(4):
        edits = [("D", state, DELETE)]
        if fault != REMOVED and (state, role) in FOLLOWS:
            edits.append(("K", role, extra))
        if fault != REMOVED:
            edits.append(("R", NEXT[state], RELABEL + extra))
        found.append(tuple(edits))
    return tuple(found)


def costs_before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a turn, inserts before it included, given those after it."""
    costs = [min(cost + after[to] for _, to, cost in edits) for edits in turn_edits(turn)]
    for _ in range(2):
        costs = [min(costs[s], INSERT + costs[NEXT[s]]) for s in range(4)]
    return tuple(costs)


def costs_after(turn: int, before: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost of reaching each state after a turn, given those before it."""
    costs = list(before)
    for _ in range(2):
        for s in range(4):
            costs[NEXT[s]] = min(costs[NEXT[s]], INSERT + costs[s])
    after = [NEVER] * 4
    for state, edits in enumerate(turn_edits(turn)):
        for _, to, cost in edits:
            after[to] = min(after[to], costs[state] + cost)
    return tuple(after)


def first_edit(turn: int, state: int, before: tuple[int, ...], after: tuple[int, ...]) -> tuple[str, int]:
    """The first letter of the best edits from ``state`` on, and the state after it. An insert stays before the turn."""
    choices = {letter: to for letter, to, cost in turn_edits(turn)[state] if cost + after[to] == before[state]}
    if "D" not in choices and INSERT + before[NEXT[state]] == before[state]:
        return "I", NEXT[state]
    letter = min(choices)
    return letter, choices[letter]


def crossing(turns: bytes, start: int, costs: tuple[int, ...]) -> int:
    """The state after ``turns`` on the best edits from ``start`` whose letters come first, if going on from each
    state costs ``costs``."""
    reached = list(range(4))
    for turn in reversed(turns):
        before, now = costs_before(turn, costs), []
        for state in range(4):
            letter, to = "I", state
            while letter == "I":
                letter, to = first_edit(turn, to, before, costs)
            now.append(reached[to])
        costs, reached = before, now
    return reached[start]


def best_edits(turns: bytes, start: int, goal: tuple[int, ...]) -> str:
    """The letters of the cheapest edits of ``turns`` from a state, if ending in each state costs ``goal``."""
    if len(turns) == 1:
        before, letters, state = costs_before(turns[0], goal), "", start
        while not letters or letters[-1] == "I":
            letter, state = first_edit(turns[0], state, before, goal)
            letters += letter
        return letters
    middle = len(turns) // 2
    forward = tuple(0 if s == start else NEVER for s in range(4))
    for turn in turns[:middle]:
        forward = costs_after(turn, forward)
    backward = goal
    for turn in reversed(turns[middle:]):
        backward = costs_before(turn, backward)
    sums = [a + b for a, b in zip(forward, backward)]
    meet = sums.index(min(sums)) if sums.count(min(sums)) == 1 else crossing(turns[:middle], start, backward)
    return best_edits(turns[:middle], start, tuple(0 if s == meet else NEVER for s in range(4))) + best_edits(turns[middle:], meet, goal)


@lru_cache(maxsize=50_000)
def short_plan(turns: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits: K(eep), R(elabel), D(elete), I(nsert)."""
    if not turns:
        return 0, ""
    costs = AT_END
    for turn in reversed(turns):
        costs = costs_before(turn, costs)
    letters, state = best_edits(turns, START, AT_END), START
    for _, _, state in walk(letters, turns):
        pass
    return costs[START], letters + "I" * (AT_END[state] // INSERT)


def repair_plan(turns: bytes) -> tuple[int, str]:
    """As :func:`short_plan`; only short conversations, of which many are alike, are remembered."""
    return short_plan(turns) if len(turns) <= 32 else short_plan.__wrapped__(turns)


def walk(letters: str, turns: bytes) -> Iterator[tuple[str, int, int]]:
    """Each edit with the number of the turn it is about (for an insert: of the next one) and the state after it."""
    state = k = 0
    for letter in letters:
        if letter == "K":
            state = turns[k] & 3
        elif letter != "D":
            state = NEXT[state]
        yield letter, k, state
        k += letter != "I"


def ordered(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one task each, their turns in order."""
    keys = ["conv_id", *first, "turn", "role", "text"]
    return turns.repartition("conv_id").sortWithinPartitions(*keys)


def clean(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns binary"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend its structure.

    A turn is blank, a duplicate (an earlier turn has its role and text) or truncated (its last
    character isn't one of ``.!?``); the first of these counts. Keeping a turn costs nothing, making it the
    user's or the assistant's 3, deleting it 4, inserting an empty one 3, and leaving a truncated one 3
    more. Blank and duplicate turns are always deleted.

    Returns a row per conversation: ``gaps`` (missing numbers between its first and last turn), ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles may not follow each other), ``cost``,
    ``audit`` (the first letters of the edits keep, relabel, delete and insert, in order; of equally cheap ones those that
    come first in the alphabet), and ``turns`` (a byte for each turn, as :func:`repaired_turns` needs it).

    Turns are taken by ``turn``, nulls first, those with the same number by role and text. A null role or text
    counts as one blank; rows without ``conv_id`` belong to no conversation and are left out.
    """
    ended = F.rtrim("text", F.lit(BLANKS))
    read = ordered(clean(turns)).select(
        "conv_id",
        "turn",
        F.substring("role", 1, 1).alias("initial"),
        F.right(ended, F.lit(1)).alias("last"),
        F.xxhash64("role", "text").alias("hash"),
        F.xxhash64(F.lit(1), "role", "text").alias("more_hash"),
    )
    out = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("turns", pa.binary())])

    def plan(batches):
        current, done = None, []
        for batch in batches:
            for conv_id, turn, initial, last, *key in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "last", "hash", "more_hash"))):
                if current is None or current.conv_id != conv_id:
                    done += [current.result()] if current else []
                    current = Conversation(conv_id)
                current.add(turn, initial, last, tuple(key))
            yield pa.RecordBatch.from_pylist(done, schema=out)
            done = []
        if current:
            yield pa.RecordBatch.from_pylist([current.result()], schema=out)

    return read.mapInArrow(plan, PLAN)


class Conversation:
    """What is known of a conversation while its turns are read."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.seen = conv_id, bytearray(), set()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.before = None
        self.numbers = 0

    def add(self, turn: int | None, initial: str, ending: str, key: tuple[int, int]) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.numbers += 1
        fault = "blank" if not ending else "duplicate" if key in self.seen else "truncated" if ending not in ".!?" else None
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.before = initial
        self.turns.append(INITIALS.get(initial, 0) + {None: SOUND, "truncated": TRUNCATED}.get(fault, REMOVED))

    def result(self) -> dict:
        cost, audit = repair_plan(bytes(self.turns))
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "cost": cost, "audit": audit, "turns": bytes(self.turns)}


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of ``plans``: ``conv_id, place`` (from 0), ``role, text``.

    Inserted turns have an empty text. The turns of a conversation come in order and within one task. Nothing
    is left of a conversation whose turns are all deleted.
    """
    nothing = F.lit(None)
    heads = plans.select("conv_id", F.lit(0).alias("part"), nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"), nothing.cast("string").alias("text"), "audit", "turns")
    rows = clean(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", nothing.cast("string").alias("audit"), nothing.cast("binary").alias("turns"))
    out = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches):
        place, edits, waiting = 0, iter(()), None
        for batch in batches:
            done = []
            for conv_id, part, role, text, audit, kinds in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "role", "text", "audit", "turns"))):
                if part == 0:
                    place, edits = 0, walk(audit, kinds)
                    waiting = next(edits, None)
                else:
                    letter, _, state = waiting
                    if letter != "D":
                        done.append((conv_id, place, role if letter == "K" else ROLE[state], text))
                        place += 1
                    waiting = next(edits, None)
                while waiting and waiting[0] == "I":
                    done.append((conv_id, place, ROLE[waiting[2]], ""))
                    place += 1
                    waiting = next(edits, None)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [[]] * 4, out)], schema=out)

    return ordered(heads.union(rows), "part").mapInArrow(apply, "conv_id long, place long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults, cost and edits of each conversation, and a checksum of what it is after repair.

    See :func:`plan_repairs`; ``repaired_sha256`` is that of its turns as ``role:text``, joined by line breaks.
    ``conversations`` (``conv_id``) names conversations to report even if no turn of theirs is left: they have
    zeros, no edits and the checksum of nothing.
    """
    plans = staged(plan_repairs(turns), "repair-plans")
    out = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def checksums(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [[]] * 2, out)], schema=out)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], schema=out)

    sums = repaired_turns(turns, plans).mapInArrow(checksums, "conv_id long, repaired_sha256 string")
    ids = plans.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(plans, "conv_id", "left").join(sums, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")
    )

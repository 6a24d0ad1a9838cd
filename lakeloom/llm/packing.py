"""Pack tokenized documents into fixed-length training sequences.

Documents become pieces of at most ``max_tokens`` tokens. Only the number of pieces of each length
matters for packing, so the plan is computed from that histogram, whose size is bounded by
``max_tokens``: patterns of two or three lengths that fill a sequence are enumerated, non-negative
least squares finds how often to repeat each so that together they use up the histogram, the counts
are rounded down, and what is left is packed best fit, longest first. Spark then deals the pieces
out to the planned places in one pass, with no sort of all pieces and no task that sees a whole
length class.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeloom.llm.common import arrow_batch, small_slices, staged, table

# The split pattern of byte-level BPE vocabularies of the 50,257-token kind.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The split pattern takes too much memory on longer runs of white space.
LONG_BLANK = re.compile(r"\s{4096}")

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, block long, slot long"


@lru_cache(maxsize=2)
def byte_level_encoder(vocabulary: bytes):
    """An encoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    The ids equal those of the ``tokenizers`` library with ``add_special_tokens=False``; this encoder
    is several times faster. Ids must follow merge order, as they do in such vocabularies. Added tokens
    that stand in a text have ids of their own if special tokens are allowed.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def any_text_encoder(vocabulary: bytes):
    """The ``tokenizers`` library's own encoder: slower, but fit for any text."""
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(vocabulary)


def token_ids(text: str, vocabulary: bytes) -> list[int]:
    if LONG_BLANK.search(text):
        return any_text_encoder(vocabulary).encode(text, add_special_tokens=False).ids
    return byte_level_encoder(vocabulary).encode(text, allowed_special="all")


def piece_starts(n_tokens: int, max_tokens: int) -> list[int]:
    """Where the pieces of a document start: all have ``max_tokens`` tokens but for the first,
    which may be shorter."""
    return [0, *range(n_tokens % max_tokens or max_tokens, n_tokens, max_tokens)]


def token_pieces(docs: DataFrame, vocabulary: bytes, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize every document (null text counts as empty), append ``end_id`` and cut it into pieces.

    ``block`` and ``slot`` number the pieces of each length within a task. They are only stable
    once the result is written.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    out = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32())] + [(c, pa.int64()) for c in ("start", "length", "ids_crc32", "block", "slot")])

    def encode(batches):
        block, used = TaskContext.get().partitionId(), np.zeros(max_tokens + 1, dtype=np.int64)
        for batch in small_slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*token_ids(text or "", shared.value), end_id], dtype="<u4")
                starts = piece_starts(len(ids), max_tokens)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), block, int(used[b - a])))
                    used[b - a] += 1
            yield arrow_batch(out, list(zip(*rows)))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, PIECE_SCHEMA)


def full_patterns(size: int) -> np.ndarray:
    """Every way to fill ``size`` with two or three lengths, longest first; a row holds three
    lengths, of which the last may be 0."""
    a, b = np.meshgrid(np.arange(1, size), np.arange(1, size), indexing="ij")
    c = size - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def repeat_counts(histogram: np.ndarray, patterns: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern so that together they use
    ``histogram[length]`` pieces of each length. Accelerated projected gradient steps; the matrix
    has at most three entries a column and is never built."""
    target = histogram.astype(float).copy()
    target[0] = 0

    def used(x):
        total = sum(np.bincount(patterns[:, k], weights=x, minlength=len(target)) for k in range(3))
        total[0] = 0
        return total

    def gathered(r):
        return r[patterns].sum(axis=1)

    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = gathered(used(probe))
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        moved = np.maximum(0, ahead - gathered(used(ahead) - target) / norm)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = moved + (momentum - 1) / following * (moved - x)
        x, momentum = moved, following
    return x


def best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``left[length]`` pieces best fit, longest first. Equal bins are kept as one entry with
    a count, so the work depends on the number of lengths, not of pieces."""
    open_bins: dict[int, list[list]] = {}
    for length in range(size, 0, -1):
        n = int(left[length])
        for room in sorted(r for r in open_bins if r >= length):
            while n and open_bins[room]:
                pattern, count = open_bins[room].pop()
                per_bin = min(room // length, n)
                take = min(n // per_bin, count)
                if take < count:
                    open_bins[room].append([pattern, count - take])
                open_bins.setdefault(room - per_bin * length, []).append([pattern + (length,) * per_bin, take])
                n -= take * per_bin
        fits = size // length
        for per_bin, count in ((fits, n // fits), (n % fits, 1)):
            if per_bin and count:
                open_bins.setdefault(size - per_bin * length, []).append([(length,) * per_bin, count])
    return [(pattern, count) for bins in open_bins.values() for pattern, count in bins]


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths with repeat counts that use up ``histogram`` exactly."""
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    if size > 2 and left.any():
        patterns = full_patterns(size)
        wanted = repeat_counts(left, patterns)
        for k in np.flatnonzero(wanted >= 1)[np.argsort(-wanted[wanted >= 1], kind="stable")]:
            lengths, needed = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            count = int(min(np.floor(wanted[k]), (left[lengths] // needed).min()))
            if count:
                left[lengths] -= needed * count
                plan.append((tuple(int(x) for x in patterns[k] if x), count))
    return plan + best_fit(left, size)


def planned_places(plan: list[tuple[tuple[int, ...], int]], size: int) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length: the run's sort key (length, first rank), the sequence of
    its first piece, and the offset all its pieces have."""
    runs, used, sequence = [], np.zeros(size + 1, dtype=np.int64), 0
    for pattern, count in plan:
        offset = 0
        for length in pattern:
            runs.append((length, int(used[length]), sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    runs.sort()
    lengths, first, sequences, offsets = (np.array(c, dtype=np.int64) for c in zip(*runs))
    return (lengths << 48) + first, sequences, offsets


def pack_documents(docs: DataFrame, vocabulary: bytes, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of at most ``max_tokens`` tokens as it can.

    Returns one row per piece: ``doc_id, piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset`` (its place there; a sequence has no gaps). A null or empty text is
    a document with the end token alone. Rows with the same or a null ``doc_id`` are packed like any
    others. An empty table gives no rows. Further columns are ignored.
    """
    pieces = staged(token_pieces(docs, vocabulary, max_tokens, end_id), "pieces")
    counts = staged(pieces.groupBy("block", "length").count(), "piece-counts")
    histogram = np.zeros(max_tokens + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most max_tokens rows
        histogram[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("block", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["block", "length"]).withColumn("rank", F.col("first") + F.col("slot"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    if not histogram.any():
        return ranked.select(*columns[:5], F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    keys, sequences, offsets = planned_places(packing_plan(histogram), max_tokens)

    def place(batches):
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            sequence = sequences[run] + rank - (keys[run] & ((1 << 48) - 1))
            yield pa.RecordBatch.from_arrays([batch[c] for c in columns[:5]] + [pa.array(sequence), pa.array(offsets[run])], names=columns)

    return ranked.select(*columns[:5], "rank").mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The byte-level vocabulary of the tokenizer folder (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"), read_vocabulary())

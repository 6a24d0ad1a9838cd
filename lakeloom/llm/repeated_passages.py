"""Remove passages that an earlier document already holds, byte for byte.

Every string of ``least`` bytes (a window) has a seed: of the shorter strings in it, the one with the
smallest hash. Neighbouring windows mostly share their seed and make up a piece. Equal windows have
equal seeds, so pieces are dealt out by seed and all places of a repeated string meet in one group:

1. Each document sends two short hashes for each piece, one of the seed and one of its bytes. They tell which
   pieces are found whole in an earlier document, and which seeds have pieces that differ.
2. Only of the latter are the bytes needed, once for each different piece. Over these a suffix array
   is built with the common-prefix length of neighbours. Its intervals form a tree, which is scanned
   with a stack; an interval whose places all come after the same byte is part of a longer one and is
   passed over. The others are the maximal repeats, each with all its places. A seed with very many
   different pieces, such as a common phrase in ever new surroundings, would not fit in a task: its
   pieces are cut into their windows, which are dealt out by their own hashes.
3. What a repeat covers in any document but the first is removed.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import staged, table, text_slices
from lakeloom.llm.ngram_join import mixed

SEED_BYTES = 24

# Text whose pieces are looked at together.
BUCKET_BYTES = 8 << 20

# What is sent of each piece: 32 bits of its seed and 48 of its content, which only has to tell
# pieces of one seed apart.
PACKED = [("seed", "<u4"), ("content", "<u4"), ("more", "<u2")]

# What comes back for a text: four times the piece's number within its bucket, and one more if its bytes are
# needed, or two more if its windows are.
ANSWER = [("text_key", "<i8"), ("pick", "<i4")]
TOLD = [*ANSWER, ("bucket", "<i8")]

# Suffixes that are sorted at once.
SORTED_AT_ONCE = 200_000

# Different pieces of one seed that are compared in one task.
PIECES_TOGETHER = 5_000


class Pieces:
    """The pieces of some texts: ``doc`` (number of the text), ``start``, ``windows`` (how many it
    has), ``seed`` and ``content`` (hashes)."""

    def __init__(self, texts: list[bytes], least: int):
        span = least - SEED_BYTES + 1
        buffer = b"".join(texts) + bytes(2 * least)
        n = len(buffer) - 2 * least
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(lengths)
        eight = np.ndarray(n + 2 * least - 7, dtype="<u8", buffer=buffer, strides=(1,))
        hashes = mixed(mixed(mixed(eight[:n]) ^ eight[8 : 8 + n]) ^ eight[16 : 16 + n])
        size = 1
        while 2 * size <= span:
            hashes = np.minimum(hashes[:-size], hashes[size:])
            size *= 2
        hashes = np.minimum(hashes[: len(hashes) - (span - size)], hashes[span - size :])
        doc = np.repeat(np.arange(len(texts)), lengths)[: len(hashes)]
        place = np.arange(len(hashes))
        whole = place + least <= ends[doc]
        hashes, doc, place = hashes[whole], doc[whole], place[whole]
        first = np.ones(len(place), dtype=bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        # No piece has more than ``span`` windows, so that all have bounded length.
        run = np.flatnonzero(first)
        first |= (np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))) % span == 0
        run = np.flatnonzero(first)
        self.windows = np.diff(np.append(run, len(place)))
        at = place[run]
        self.doc, self.start, self.seed = doc[run], at - (ends - lengths)[doc[run]], mixed(hashes[run])
        last = at + self.windows + least - 1 - 8
        content = self.windows.astype(np.uint64)
        for offset in range(0, least + span, 8):
            content = mixed(content ^ eight[np.minimum(at + offset, last)])
        self.content = content


def pack(pieces: Pieces, chosen: np.ndarray) -> bytes:
    row = np.empty(len(chosen), dtype=PACKED)
    row["seed"] = pieces.seed[chosen] & np.uint64(0xFFFFFFFF)
    row["content"] = pieces.content[chosen] & np.uint64(0xFFFFFFFF)
    row["more"] = pieces.content[chosen] >> np.uint64(48)
    return row.tobytes()


def bucket_of(pieces: Pieces, buckets: int) -> np.ndarray:
    return ((pieces.seed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value of a sorted array, with the start and end of its run."""
    cuts = np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values)) if len(values) else np.zeros(1, np.int64)
    return zip(values[cuts[:-1]].tolist(), cuts[:-1].tolist(), cuts[1:].tolist())


def repeated_pieces(rows: np.ndarray, doc: np.ndarray, doc_ids: np.ndarray, together: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which pieces an earlier document holds whole, and which have to be compared by their bytes: the
    first of each content, if the seed has several in several documents. Those of seeds with more than
    ``together`` such pieces come apart from the others, last."""
    seed = rows["seed"].astype(np.uint64)
    content = rows["content"].astype(np.uint64) | rows["more"].astype(np.uint64) << np.uint64(32)
    ids = doc_ids[doc]
    order = np.lexsort((ids, content, seed))
    seed, content, ids = seed[order], content[order], ids[order]
    new_seed = np.append(True, seed[1:] != seed[:-1])
    new_content = new_seed | np.append(True, content[1:] != content[:-1])
    groups, kinds = np.flatnonzero(new_seed), np.flatnonzero(new_content)
    first = np.repeat(ids[kinds], np.diff(np.append(kinds, len(ids))))
    several = (np.minimum.reduceat(ids, groups) < np.maximum.reduceat(ids, groups)) & (np.add.reduceat(new_content.astype(np.int64), groups) > 1)
    compared = ids == first
    crowded = np.add.reduceat(compared.astype(np.int64), groups) > together
    several, crowded = (np.repeat(x, np.diff(np.append(groups, len(ids)))) for x in (several, crowded))
    return order[~compared], order[several & compared & ~crowded], order[several & compared & crowded]


def maximal_repeats(pieces: list[bytes], least: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Maximal repeats of ``least`` bytes or more: length, and the piece and offset of every place.

    A repeat may go on beyond a piece, so places at the start of a piece count as if a different byte
    came before each.
    """
    lengths = np.array([len(p) for p in pieces])
    width = int(lengths.max())
    padded = np.zeros((len(pieces), 2 * width), dtype=np.uint8)
    padded[np.arange(2 * width) < lengths[:, None]] = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    counts = lengths - least + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(padded.ravel(), width)[piece * 2 * width + offset]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    suffixes, piece, offset = suffixes[order], piece[order], offset[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    rest = lengths[piece] - offset
    common = np.concatenate([[0], np.minimum(common, np.minimum(rest[1:], rest[:-1])), [0]])
    before = np.where(offset > 0, padded[piece, offset - 1].astype(np.int64), -1)
    changes = np.cumsum(np.concatenate([[0], (before[1:] != before[:-1]) | (before[1:] < 0)]))
    found = []

    def interval(a: int, b: int, length: int) -> None:
        if changes[b] > changes[a] or before[a] < 0:
            found.append((length, piece[a : b + 1], offset[a : b + 1]))

    open_at: list[tuple[int, int]] = []  # first suffix and common length, each longer than the one below
    for k in np.flatnonzero((common >= least) | np.append(False, common[:-1] >= least)).tolist():
        length, start = int(common[k]), k - 1
        while open_at and open_at[-1][1] > length:
            start, longer = open_at.pop()
            interval(start, k - 1, longer)
        if length >= least and (not open_at or open_at[-1][1] < length):
            open_at.append((start, length))
    return found


def covered_spans(seeds: np.ndarray, pieces: list[bytes], doc_ids: np.ndarray, least: int):
    """For pieces sorted by seed: piece, offset and length of what an earlier document holds."""
    cuts = np.append(np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1])), len(seeds))
    at = 0
    while at < len(cuts) - 1:
        size, end = 0, at
        while end < len(cuts) - 1 and (end == at or size < SORTED_AT_ONCE):
            size += sum(len(p) - least + 1 for p in pieces[cuts[end] : cuts[end + 1]])
            end += 1
        ids = doc_ids[cuts[at] : cuts[end]]
        for length, piece, offset in maximal_repeats(pieces[cuts[at] : cuts[end]], least):
            later = ids[piece] > ids[piece].min()
            yield from zip((piece[later] + cuts[at]).tolist(), offset[later].tolist(), [length] * int(later.sum()))
        at = end


def lists(row: np.ndarray, n_rows: int, **fields: pa.Array | np.ndarray) -> pa.ListArray:
    """A list of structs for each of ``n_rows`` rows; ``row`` says which one each struct belongs to, in order."""
    structs = pa.StructArray.from_arrays([pa.array(f) if isinstance(f, np.ndarray) else f for f in fields.values()], names=list(fields))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n_rows + 1)), pa.int32()), structs)


def merged(row: np.ndarray, start: np.ndarray, end: np.ndarray, n_rows: int) -> pa.ListArray:
    """The spans of each row, sorted and joined where they touch or overlap."""
    # All rows lie one behind the other on one line, far enough apart not to touch.
    far = row.astype(np.int64) << 36
    order = np.argsort(far + start, kind="stable")
    start, reach = (far + start)[order], np.maximum.accumulate((far + end)[order])
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1])) if len(start) else np.zeros(0, np.int64)
    last = np.append(first[1:] - 1, len(start) - 1)[: len(first)]
    row = start[first] >> 36
    return lists(row, n_rows, start=start[first] - (row << 36), end=reach[last] - (row << 36))


def repeated_windows(pieces: DataFrame, least: int) -> DataFrame:
    """For pieces (``doc_id, text_key, start, bytes``): each window that a piece of an earlier document
    holds, as ``doc_id, text_key, start, end``. No task has to hold all pieces with a common string."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - least)).alias("at")
    window = F.substring("bytes", F.col("at") + 1, F.lit(least))
    windows = pieces.select("doc_id", "text_key", "start", "bytes", at).select("doc_id", "text_key", (F.col("start") + F.col("at")).alias("start"), F.xxhash64(window).alias("hash"), F.xxhash64(F.lit(1), window).alias("more_hash"))
    first = windows.groupBy("hash", "more_hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    # Read back from files, so that the join can split a window that very many pieces hold.
    found = windows.join(staged(first, "first-windows"), ["hash", "more_hash"]).where("doc_id > first")
    return found.select("doc_id", "text_key", "start", (F.col("start") + least).alias("end"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` (binary; null counts as empty) and ``text_key``, a hash of both."""
    text = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("text_key", F.xxhash64("doc_id", "text"))


def repeated_spans(docs: DataFrame, least: int = 50, together: int = PIECES_TOGETHER) -> DataFrame:
    """The documents that hold something repeated: ``doc_id, text_key`` (of :func:`keyed_texts`) and ``spans``.

    See :func:`remove_repeats`. ``together`` bounds the different pieces of one seed that a task
    compares at once; the result doesn't depend on it.
    """
    if least < SEED_BYTES + 8:
        raise ValueError(f"repeats must have at least {SEED_BYTES + 8} bytes")
    texts = keyed_texts(docs).where("doc_id is not null")
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def send(batches):
        for batch in text_slices(batches):
            pieces = Pieces([t.as_py() for t in batch["text"]], least)
            bucket = bucket_of(pieces, buckets)
            order = np.argsort(bucket, kind="stable")
            ids, keys = (batch[c].to_numpy() for c in ("doc_id", "text_key"))
            out = []
            for k, start, end in runs(bucket[order]):
                chosen = order[start:end]
                held, counts = np.unique(pieces.doc[chosen], return_counts=True)
                out.append((k, ids[held].tobytes(), keys[held].tobytes(), counts.astype("<i4").tobytes(), pack(pieces, chosen)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] + [pa.binary()] * 4)], names=["bucket", "doc_ids", "text_keys", "counts", "pieces"])

    def by_bucket(batches):
        held, current = [], None
        for batch in batches:
            for bucket, *part in zip(*(batch[c].to_pylist() for c in ("bucket", "doc_ids", "text_keys", "counts", "pieces"))):
                if bucket != current and held:
                    yield current, held
                    held = []
                current = bucket
                held.append(part)
        if held:
            yield current, held

    def look(batches):
        for bucket, parts in by_bucket(batches):
            ids, keys, counts, rows = (np.frombuffer(b"".join(c), t) for c, t in zip(zip(*parts), ("<i8", "<i8", "<i4", PACKED)))
            parts.clear()
            doc = np.repeat(np.arange(len(counts)), counts)
            number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            kinds = repeated_pieces(rows, doc, ids, together)
            picked = np.concatenate(kinds)
            answers = np.empty(len(picked), dtype=ANSWER)
            answers["text_key"], answers["pick"] = keys[doc[picked]], np.concatenate([4 * number[chosen] + kind for kind, chosen in enumerate(kinds)])
            to = keys[doc[picked]] % buckets
            order = np.argsort(to, kind="stable")
            found = list(runs(to[order]))
            full = [reader for reader, _, _ in found]
            answers = [answers[order[start:end]].tobytes() for _, start, end in found]
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array([bucket] * len(full), pa.int64()), pa.array(answers, pa.binary())], names=["reader", "bucket", "answers"])

    # Each bucket answers the tasks that hold the texts, not each text.
    sent = texts.mapInArrow(send, "bucket long, doc_ids binary, text_keys binary, counts binary, pieces binary")
    answers = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(look, "reader long, bucket long, answers binary")

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        told = [np.zeros(0, dtype=TOLD)]
        for bucket, packed in zip(answers["bucket"].to_pylist(), answers["answers"]):
            rows = np.frombuffer(packed.as_py(), ANSWER)
            told.append(np.empty(len(rows), dtype=TOLD))
            told[-1]["text_key"], told[-1]["pick"], told[-1]["bucket"] = rows["text_key"], rows["pick"], bucket
        told = np.concatenate(told)
        told = told[np.argsort(told["text_key"], kind="stable")]
        return pa.Table.from_batches([with_answers(batch, told) for batch in text_slices(texts.to_batches())])

    def with_answers(batch: pa.RecordBatch, told: np.ndarray) -> pa.RecordBatch:
        texts, n = [t.as_py() for t in batch["text"]], batch.num_rows
        pieces = Pieces(texts, least)
        bucket = bucket_of(pieces, buckets)
        order = np.lexsort((bucket, pieces.doc))
        ordered = pieces.doc[order] * buckets + bucket[order]
        first, last = (np.searchsorted(told["text_key"], batch["text_key"].to_numpy(), side) for side in ("left", "right"))
        doc = np.repeat(np.arange(n), last - first)
        answer = told[np.arange(len(doc)) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)]
        chosen = order[np.searchsorted(ordered, doc * buckets + answer["bucket"]) + answer["pick"] // 4]
        start, end = pieces.start[chosen], pieces.start[chosen] + pieces.windows[chosen] + least - 1
        whole, odd, many = (answer["pick"] % 4 == kind for kind in range(3))

        def raw(kind):
            return pa.array([texts[k][x:y] for k, x, y in zip(doc[kind].tolist(), start[kind].tolist(), end[kind].tolist())], pa.binary())

        found = [
            merged(doc[whole], start[whole], end[whole], n),
            lists(doc[odd], n, seed=pieces.seed[chosen[odd]].view(np.int64), start=start[odd], bytes=raw(odd)),
            lists(doc[many], n, start=start[many], bytes=raw(many)),
        ]
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *found], names=["doc_id", "text_key", "spans", "unsure", "crowded"]).filter(pa.array(last > first))

    span = "array<struct<start: long, end: long>>"
    asked = texts.groupBy(F.pmod("text_key", F.lit(buckets)).alias("reader"))
    cuts = asked.cogroup(answers.groupBy("reader")).applyInArrow(cut, f"doc_id long, text_key long, spans {span}, unsure array<struct<seed: long, start: long, bytes: binary>>, crowded array<struct<start: long, bytes: binary>>")
    cuts = staged(cuts, "repeats")

    def compare(batches):
        held: list[pa.RecordBatch] = []

        def spans(rows: list[pa.RecordBatch]):
            part = pa.Table.from_batches(rows).combine_chunks()
            ids, keys, starts = (part[c].to_numpy() for c in ("doc_id", "text_key", "start"))
            found = np.array(list(covered_spans(part["seed"].to_numpy(), part["bytes"].to_pylist(), ids, least)), dtype=np.int64).reshape(-1, 3)
            start = starts[found[:, 0]] + found[:, 1]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[found[:, 0]], keys[found[:, 0]], start, start + found[:, 2])], names=["doc_id", "text_key", "start", "end"])

        for batch in batches:
            seeds = batch["seed"].to_numpy()
            # All but the last seed of a batch are complete.
            last = int(np.searchsorted(seeds, seeds[-1])) if len(seeds) else 0
            if held and last:
                yield spans([*held, batch.slice(0, last)])
                held = []
            elif last:
                yield spans([batch.slice(0, last)])
            held.append(batch.slice(last))
        if any(b.num_rows for b in held):
            yield spans(held)

    unsure = cuts.select("doc_id", "text_key", F.inline("unsure")).distinct()
    more = unsure.repartition("seed").sortWithinPartitions("seed").mapInArrow(compare, "doc_id long, text_key long, start long, end long")
    more = more.union(repeated_windows(cuts.select("doc_id", "text_key", F.inline("crowded")), least))
    more = more.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("more"))

    @F.arrow_udf(span)
    def joined(spans: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy(zero_copy_only=False))
        start, end = (spans.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("start", "end"))
        return merged(row, start, end, len(spans))

    both = F.concat("spans", F.coalesce("more", F.array().cast(span)))
    found = cuts.select("doc_id", "text_key", "spans").dropDuplicates(["doc_id", "text_key"]).join(more, ["doc_id", "text_key"], "left")
    return staged(found.select("doc_id", "text_key", both.alias("spans")).where(F.size("spans") > 0).select("doc_id", "text_key", joined("spans").alias("spans")), "repeated-spans")


def remove_repeats(docs: DataFrame, least: int = 50, together: int = PIECES_TOGETHER) -> DataFrame:
    """Every document's text and the spans of it that an earlier document holds.

    A byte is removed if a string of ``least`` bytes that covers it also starts in a document with a
    smaller ``doc_id``; overlaps count, strings are taken from the text as it came, and none reaches from one
    document into another. Returns one row per row of ``docs``: ``doc_id, text`` (binary, as it came;
    null counts as empty) and ``spans`` (an array of ``start`` and ``end`` in bytes, sorted and apart).
    Rows with the same ``doc_id`` don't remove each other's text; rows without one keep theirs and remove
    nothing. Further columns are ignored. See :func:`repeated_spans` for ``together``.
    """
    spans = repeated_spans(docs, least, together)
    nothing = F.array().cast(spans.schema["spans"].dataType)
    return keyed_texts(docs).join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", F.coalesce("spans", nothing).alias("spans"))


def kept_bytes(text: bytes, spans: list[dict]) -> bytes:
    """The text without its removed spans."""
    ends = [0, *(s["end"] for s in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(text)]))


def without_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """The rows of ``docs`` with all their columns and what :func:`remove_repeats` leaves of ``text``; a
    character that is cut in two goes too. ``n_chars``, if there is such a column, is counted anew."""
    doc_id = F.col("doc_id").cast("long")
    key = F.xxhash64(doc_id, F.col("text").cast("string").cast("binary"))

    @F.arrow_udf("string")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([s.as_py() and kept_bytes(t.as_py().encode(), s.as_py()).decode("utf-8", "ignore") for t, s in zip(texts, spans)], pa.string())

    rows = docs.select(F.struct("*").alias("row"), doc_id.alias("doc_id"), key.alias("text_key"))
    rows = rows.join(repeated_spans(docs, least), ["doc_id", "text_key"], "left")
    # Only texts that lose something go through Python.
    cut = rest(F.when(F.col("spans").isNotNull(), F.col("row")["text"].cast("string")), "spans")
    rows = rows.select("row", "spans", cut.alias("cut")).select("row", F.when(F.col("spans").isNull(), F.col("row")["text"]).otherwise(F.col("cut")).alias("rest"))
    changed = {"text": F.col("rest"), "n_chars": F.length("rest")}
    return rows.select(*[changed[f.name].cast(f.dataType).alias(f.name) if f.name in changed else F.col("row")[f.name].alias(f.name) for f in docs.schema])


def repeat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from each document, and a checksum of what stays."""

    @F.arrow_udf("string")
    def checksum(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(kept_bytes(t.as_py(), s.as_py())).hexdigest() for t, s in zip(texts, spans)])

    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(table(spark, sf_dir, "documents")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), checksum("text", "spans").alias("kept_sha256")
    )

"""Count word pieces without building them.

The vocabulary is a trie. Each node has a failure link to the node that matching goes on from when
the next byte has no edge, and the number of pieces that are finished on the way. A word is then
read once, byte by byte, and its greedy longest-match pieces are only counted.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import WordTable, table
from lakeloom.llm.packing import byte_level_encoder, read_vocabulary

# A word or a run of signs with the space before it, or other white space.
WORDS = re.compile(r" ?\w+| ?[^\w\s]+|\s+")


class PieceCounter:
    """Greedy longest-match piece counts over a vocabulary that holds every single byte."""

    def __init__(self, pieces):
        self.edges: dict[int, int] = {}  # node * 256 + byte -> node; 0 is the root
        is_piece, parents = [False], [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.edges:
                    self.edges[key] = len(parents)
                    parents.append((node, byte))
                    is_piece.append(False)
                node = self.edges[key]
            is_piece[node] = True
        if any(b not in self.edges or not is_piece[self.edges[b]] for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.link, self.finished = [0] * len(parents), [0] * len(parents)
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node][0]] + 1
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if is_piece[node]:
                self.finished[node] = 1
                continue
            parent, byte = parents[node]
            at, count = self.link[parent], self.finished[parent]
            while at << 8 | byte not in self.edges:
                count += self.finished[at]
                at = self.link[at]
            self.link[node], self.finished[node] = self.edges[at << 8 | byte], count

    def count(self, word: bytes) -> int:
        edges, link, finished = self.edges, self.link, self.finished
        node = total = 0
        for byte in word:
            while (following := edges.get(node << 8 | byte)) is None:
                total += finished[node]
                node = link[node]
            node = following
        while node:
            total += finished[node]
            node = link[node]
        return total


@lru_cache(maxsize=2)
def piece_counts(vocabulary: bytes) -> WordTable:
    """Piece counts by word, kept for the life of a worker process."""
    counter = PieceCounter(byte_level_encoder(vocabulary)._mergeable_ranks)
    return WordTable(lambda word: counter.count(word.encode("utf-8", "surrogatepass")))


def count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs``.

    ``n_words`` counts runs of letters and digits, runs of signs and runs of white space other than
    the single space before a word. A null text counts as empty: 0 and 0. Repeated rows and null
    ids give a row each; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n_words: long, n_tokens: long>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_counts(shared.value).__getitem__
        for texts in batches:
            words, tokens = [], []
            for text in texts:
                found = WORDS.findall(text.as_py() or "")
                words.append(len(found))
                tokens.append(sum(map(pieces, found)))
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["n_words", "n_tokens"])

    return docs.select("doc_id", counted(F.col("text").cast("string")).alias("counts")).select("doc_id", "counts.*")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word-piece counts of all documents."""
    return count_tokens(table(spark, sf_dir, "documents"), read_vocabulary())

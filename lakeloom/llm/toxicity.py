"""Find toxic passages and score documents by them.

Every word has a score: the log-odds of toxic against clean documents, under a Dirichlet prior
proportional to how common the word is in both. Words that say nothing cost a little. The passages
of a text are its maximum-scoring segments, found in one scan. How surprising a segment's score is in
clean text of the same length follows an extreme-value law, whose two parameters are fitted on clean
documents. A logistic curve turns the surprise of the strongest passage into a probability. Only
passages that make a text count as toxic by themselves are reported.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.common import WordTable, bounded_sample, staged, table

WORDS = re.compile(r"\w+")

# A text with this probability or more counts as toxic.
TOXIC = 0.3

# Words say something about a text if they are this many times as common in toxic documents.
LEAST_ODDS = 2.0

# A word that was never seen gets the score of its longest beginning that was; shorter ones say
# too little about it.
SHORTEST_STEM = 4
LONGEST_STEM = 9

PASSAGES = "struct<score: double, passages: array<struct<first_word: long, last_word: long, score: double>>>"


def stems(word: str) -> list[str]:
    """The word itself, then its beginnings, longest first."""
    return [word] + [word[:n] + "-" for n in range(min(len(word) - 1, LONGEST_STEM), SHORTEST_STEM - 1, -1)]


@dataclass(frozen=True)
class ToxicityModel:
    """``words``: scores of words and stems. ``neutral``: the score of any other word. ``decay`` and
    ``rate``: the extreme-value law. ``slope`` and ``shift``: the logistic curve."""

    words: dict[str, float]
    neutral: float
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    shift: float = -30.0

    def table(self) -> WordTable:
        return WordTable(lambda word: next((self.words[s] for s in stems(word.lower()) if s in self.words), 0.0))

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the log of how many passages of this score or more clean text of this length would hold;
        0 if that is one or more."""
        return max(0.0, self.decay * score - math.log(self.rate * max(n_words, 1)))

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * surprise + self.shift))))

    def judge(self, passages: list[tuple[int, int, float]], n_words: int) -> tuple[float, list[tuple[int, int, float]]]:
        """The probability that a text is toxic, and its passages that would be enough for that alone."""
        chances = [self.probability(self.surprise(score, n_words)) for _, _, score in passages]
        return max(chances, default=self.probability(0.0)), [p for p, chance in zip(passages, chances) if chance >= TOXIC]


def maximal_segments(scored: list[tuple[int, float]], neutral: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first word, last word, score), by one scan.

    ``scored`` lists the words that have a score of their own by place; all others score
    ``neutral``, which is negative. Each candidate keeps the running total before and after it, and
    is merged with an earlier one when together they score more than either.
    """
    found: list[list] = []  # first, last, total before, total after
    total, done = 0.0, 0
    for place, score in scored:
        total += neutral * (place - done)
        done = place + 1
        before, total = total, total + score
        if score <= 0:
            continue
        new = [place, place, before, total]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= new[2]:
                k -= 1
            if k < 0 or found[k][3] >= new[3]:
                found.append(new)
                break
            new = [found[k][0], new[1], found[k][2], new[3]]
            del found[k:]
    return [(first, last, after - before) for first, last, before, after in found]


def passages_of(text: str | None, scores: WordTable, neutral: float) -> tuple[list, int]:
    """The maximal segments of a whole text, and its number of words."""
    words = WORDS.findall(text or "")
    values = np.fromiter(map(scores.__getitem__, words), dtype=np.float64, count=len(words))
    places = np.flatnonzero(values)
    return maximal_segments(list(zip(places.tolist(), values[places].tolist())), neutral), len(words)


def word_counts(labelled: DataFrame, n_toxic: int, n_clean: int, min_docs: int) -> dict[str, tuple[int, int]]:
    """In how many toxic and clean documents each word and stem stands, if in ``min_docs`` or more and in
    a larger share of the toxic ones."""
    out = pa.schema([("word", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(batches):
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                for word in {s for w in set(WORDS.findall((text.as_py() or "").lower())) for s in stems(w)}:
                    seen.setdefault(word, [0, 0])[0 if toxic else 1] += 1
            if len(seen) > 100_000:
                yield rows(seen)
                seen = {}
        yield rows(seen)

    def rows(seen):
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string())] + [pa.array([v[k] for v in seen.values()], pa.int64()) for k in (0, 1)], schema=out)

    totals = labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # A word that toxic documents don't hold more often can't start or lengthen a passage.
    return {r["word"]: (r["toxic"], r["clean"]) for r in totals.where((F.col("toxic") + F.col("clean") >= min_docs) & (F.col("toxic") > 0)).where(F.col("toxic") * n_clean > F.col("clean") * n_toxic).collect()}


def log_odds(counts: dict[str, tuple[int, int]], n_toxic: int, n_clean: int, prior: float, least_z: float) -> dict[str, float]:
    """Log-odds with a Dirichlet prior of ``prior`` documents spread as the word is over both classes.

    Only those are kept that are surely :data:`LEAST_ODDS` times as likely there: they lie ``least_z`` standard
    errors above that."""
    kept = {}
    for word, (toxic, clean) in counts.items():
        share = (toxic + clean) / (n_toxic + n_clean)
        a, b = toxic + prior * share, clean + prior * share
        no_a, no_b = n_toxic + prior - a, n_clean + prior - b
        odds = math.log(a / no_a) - math.log(b / no_b)
        if odds - math.log(LEAST_ODDS) >= least_z * math.sqrt(1 / a + 1 / no_a + 1 / b + 1 / no_b):
            kept[word] = odds
    return kept


def decay_of(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive root x of sum(weights * exp(x * scores)) = 1, for a negative mean score."""
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (weights * np.exp(np.minimum(middle * scores, 700))).sum() < 1 else (low, middle)
    return low or 1e-6


def logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps with a weak pull to zero slope."""
    slope, shift = 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([((y - p) * x).sum() - 0.01 * slope, (y - p).sum() - 0.01 * shift])
        curve = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        slope, shift = np.clip([slope, shift] + np.linalg.solve(curve, gradient), -50, 50)
    return max(float(slope), 0.0), float(shift)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, min_docs: int = 5, prior: float = 20.0, least_z: float = 2.5, neutral: float = -0.05) -> ToxicityModel:
    """Learn from documents whose ``labels`` row has ``toxic`` 0 or 1.

    At most about ``max_rows`` labelled documents are used, picked by a hash of their id, and copies count once. Four
    fifths give the word scores, the rest the extreme-value law and the logistic curve; if one of the
    two parts lacks toxic or clean documents, all give both. A document labelled both ways counts as
    toxic. Without labels of both kinds nothing is learned: every score is close to 0, and no text has
    passages.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample is bounded by max_rows, so each task can hold its ids and labels.
    chosen = F.broadcast(bounded_sample(labels, "doc_id", max_rows))
    sample = staged(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").dropDuplicates(["text", "toxic"]), "labelled")
    held = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(5)) == 0
    parts = {(r["held"], r["toxic"]): r["count"] for r in sample.groupBy(held.alias("held"), "toxic").count().collect()}
    if len({toxic for _, toxic in parts}) < 2:
        return ToxicityModel({}, neutral)
    apart = len(parts) == 4
    learned, checked = (sample.where(~held), sample.where(held)) if apart else (sample, sample)
    n_clean, n_toxic = (parts.get((False, kind), 0) + (0 if apart else parts.get((True, kind), 0)) for kind in (0, 1))
    model = ToxicityModel(log_odds(word_counts(learned, n_toxic, n_clean, min_docs), n_toxic, n_clean, prior, least_z), neutral)

    def best(batches):
        scores = model.table()
        for batch in batches:
            rows = [passages_of(text.as_py(), scores, neutral) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([n for _, n in rows], pa.int64()), pa.array([[s for *_, s in p] for p, _ in rows], pa.list_(pa.float64()))], names=["toxic", "n_words", "scores"])

    rows = checked.select("text", "toxic").mapInArrow(best, "toxic int, n_words long, scores array<double>").collect()
    clean = [r for r in rows if not r["toxic"]]
    hits = [s for r in clean for s in r["scores"]]
    n_words = sum(r["n_words"] for r in clean) + 1
    # One more hit of middling score than was seen keeps the law finite when clean text has none.
    scores = np.array([neutral, *hits, float(np.median(list(model.words.values()) or [1.0]))])
    weights = np.array([max(n_words - len(hits) - 1, 1), *[1] * (len(hits) + 1)]) / n_words
    decay = decay_of(scores, weights)
    tops = np.array([max(r["scores"], default=0.0) for r in clean])
    lengths = np.array([max(r["n_words"], 1) for r in clean])
    rate = max(len(clean), 1) / max(float((lengths * np.exp(-decay * tops)).sum()), 1.0)
    model = ToxicityModel(model.words, neutral, decay, rate)
    surprise = np.array([model.surprise(max(r["scores"]), r["n_words"]) if r["scores"] else 0.0 for r in rows])
    slope, shift = logistic_fit(surprise, np.array([float(r["toxic"]) for r in rows]))
    # A text without passages doesn't count as toxic, however common toxic documents are.
    return ToxicityModel(model.words, neutral, decay, rate, slope, min(shift, math.log(TOXIC / 2)))


def toxic_passages(spark: SparkSession, model: ToxicityModel):
    """A column over ``text``: its score from 0 to 1 and the passages found in it."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PASSAGES)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        scores = model.table()
        kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])))])
        for texts in batches:
            rows = []
            for text in texts:
                score, found = model.judge(*passages_of(text.as_py(), scores, model.neutral))
                rows.append((score, [dict(zip(("first_word", "last_word", "score"), p)) for p in found]))
            yield pa.array([{"score": s, "passages": p} for s, p in rows], type=kind)

    return scored(F.col("text").cast("string"))


def is_toxic(score):
    """Whether a text with this score counts as toxic."""
    return score >= TOXIC


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` for every row: the score lies between 0 and 1, and each passage
    has the numbers of its first and last word and its own score. A text has passages exactly if it counts as
    toxic. Null and empty texts have no passage and the lowest score. Repeated rows and null ids give a row each; further columns are
    ignored."""
    return docs.select("doc_id", toxic_passages(docs.sparkSession, model).alias("found")).select("doc_id", "found.*")


def held_out(doc_id):
    """Whether labels of a document are kept for evaluation: never learn from them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def training_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The model learned from the stored labels that aren't held out."""
    return fit_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels").where(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, and which count as toxic."""
    scored = score_toxicity(table(spark, sf_dir, "documents"), training_model(spark, sf_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", is_toxic(F.col("score")).cast("int").alias("predicted"), "passages")

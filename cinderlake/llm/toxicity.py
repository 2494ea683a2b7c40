"""Find toxic passages by the evidence of their words, and give each document a probability.

Words get the log-odds of occurring in toxic rather than clean labelled documents, with a
Dirichlet prior that follows their overall frequency; only what exceeds a confidence bound
counts, and every word costs a small constant. A linear scan then finds all maximal-scoring
segments of a text. By extreme-value theory a segment of score s is expected n exp(-ls) times by
chance among n clean words, where l follows from the clean words' own scores; what a segment
scores beyond that is significant. The evidence of a document's significant passages is turned
into a probability on labelled documents that the word scores have not seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.encoding import WordTable, rows_of

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 18
SCORES = "doc_id long, score double, passages array<struct<start: int, end: int, evidence: double>>"


def bucket(word: str) -> int:
    return xxhash.xxh64_intdigest(word) % BUCKETS


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs as (first, last + 1, score), in one pass over the positive scores."""
    total = np.cumsum(scores, dtype=np.float64)
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum at end, nearest lower one
    for at in np.flatnonzero(scores > 0).tolist():
        first, before, after = at, float(total[at] - scores[at]), float(total[at])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                break
            first, before, next_lower = found[lower][0], found[lower][2], found[lower][4]
            del found[lower:]
            lower = next_lower
        found.append((first, at + 1, before, after, lower))
    return [(first, end, after - before) for first, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Scores of hashed words, their extreme-value rate, and the curve from evidence to probability."""

    weights: np.ndarray
    rate: float
    base: float = -4.0
    slope: float = 1.0

    def scorer(self):
        """A function from a text to its words' number and significant segments, with a table of known words."""
        table = WordTable(lambda word: float(self.weights[bucket(word)]), limit=200_000)

        def significant(text: str | None) -> list[tuple[int, int, float]]:
            words = WORD.findall(text.lower()) if text else []
            scores = np.fromiter(map(table.__getitem__, words), np.float32, len(words))
            chance = np.log(max(len(words), 1))
            return [(a, b, e) for a, b, s in segments(scores) if (e := self.rate * s - chance) > 0]

        return significant

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.base + self.slope * np.log1p(evidence)))))


def word_scores(toxic: np.ndarray, clean: np.ndarray, prior: float, confidence: float, cost: float) -> np.ndarray:
    """Log-odds of each hashed word beyond a confidence bound, less the constant cost of a word."""
    both = toxic + clean
    expected = prior * (both + 1)
    odds = [np.log((n + expected) / ((n + expected).sum() - n - expected)) for n in (toxic, clean)]
    difference, error = odds[0] - odds[1], np.sqrt(1 / (toxic + expected) + 1 / (clean + expected))
    return (np.sign(difference) * np.maximum(np.abs(difference) - confidence * error, 0) - cost).astype(np.float32)


def extreme_value_rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive l with E[exp(l score)] = 1 over words drawn by their share; at most 10."""
    low, high = 0.0, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        if float(share @ np.exp(middle * scores.astype(np.float64))) < 1:
            low = middle
        else:
            high = middle
    return low


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Base and slope of a logistic curve over log(1 + evidence), with a weak pull towards (-4, 1)."""
    x = np.stack([np.ones_like(evidence), np.log1p(evidence)], axis=1)
    centre = np.array([-4.0, 1.0])
    at = centre.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (toxic - p) - 0.1 * (at - centre)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
        at += np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 50_000, prior: float = 0.3,
                   confidence: float = 1.5, cost: float = 0.05) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs`` with those ids.

    At most ``most_labels`` labelled rows are used, picked by a hash of their id, which bounds both
    the broadcast of labels and the work. Of these, three quarters give the word scores and the
    rest the curve. ``prior`` is the weight of the words' overall frequency, as a share of all words. Null labels and null texts teach nothing; without toxic and clean texts every
    document gets the same low probability.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(most_labels))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn(
        "curve", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0)

    def count(batches):
        table, counts = WordTable(bucket, limit=200_000), np.zeros((2, BUCKETS), np.int64)
        for text, toxic in rows_of(batches, "text", "toxic"):
            words = WORD.findall(text.lower()) if text else []
            counts[toxic] += np.bincount(np.fromiter(map(table.__getitem__, words), np.int64, len(words)), minlength=BUCKETS)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (seen, counts[1][seen], counts[0][seen])],
                                         ["bucket", "toxic", "clean"])

    counted = (texts.where(~F.col("curve")).mapInArrow(count, "bucket long, toxic long, clean long")
               .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow())
    toxic, clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    toxic[counted["bucket"]], clean[counted["bucket"]] = counted["toxic"], counted["clean"]
    if not toxic.any() or not clean.any():
        return ToxicityModel(np.full(BUCKETS, -cost, np.float32), 1.0)
    weights = word_scores(toxic, clean, prior, confidence, cost)
    model = ToxicityModel(weights, extreme_value_rate(weights, clean / clean.sum()))

    def weigh(batches):
        significant = model.scorer()
        for batch in batches:
            evidence = [sum(e for _, _, e in significant(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(evidence, pa.float64()), batch.column("toxic").cast(pa.int32())],
                                             ["evidence", "toxic"])

    curve = texts.where("curve").mapInArrow(weigh, "evidence double, toxic int").toArrow()
    model.base, model.slope = fit_curve(curve["evidence"].to_numpy(), curve["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and the significant passages, as character spans with their evidence.

    ``docs`` needs doc_id and text; only the text decides. Null and empty texts have no passages
    and get the lowest score.
    """
    def score(batches):
        significant = model.scorer()
        for batch in batches:
            scores, passages = [], []
            for text in batch.column("text").to_pylist():
                found = significant(text)
                scores.append(model.probability(sum(e for _, _, e in found)))
                spans = [word.span() for word in WORD.finditer(text)] if found else []
                passages.append([{"start": spans[a][0], "end": spans[min(b, len(spans)) - 1][1], "evidence": e}
                                 for a, b, e in found if a < len(spans)])
            span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64()),
                                              pa.array(passages, pa.list_(span))], ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(score, SCORES)


def drop_toxic_rows(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``least``.

    Each row is judged where it lies, by its own text, so nothing is shuffled and ids may be missing or
    repeat. Null and empty texts stay.
    """
    def keep(batches):
        significant = model.scorer()
        for batch in batches:
            scores = [model.probability(sum(e for _, _, e in significant(text))) for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([score < least for score in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

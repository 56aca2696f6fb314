"""Toxicity: significant toxic passages, found by a maximum-scoring segment search.

Each word weighs its log-odds of occurring in toxic rather than other texts, under a Dirichlet prior
from all texts; an unknown word weighs what the longest known stem it begins with does.  One linear scan finds every maximal segment of high total weight.  Such maxima follow
an extreme-value distribution in ordinary text, which tells the significant segments from chance; a
document's score aggregates them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.learning import in_fold, labelled_texts, saved
from homestat.sources.tables import read_table

HELD_OUT = (5, 0)
# ASCII marks end a word; letters are compared in lower case.
MARKS_TO_SPACES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


STEM_BYTES = range(8, 3, -1)


def split_words(raw: bytes) -> list[bytes]:
    return raw.translate(MARKS_TO_SPACES).split()


def forms(word: bytes) -> list[bytes]:
    """A word and the stems it goes beyond, written with a star, longest first."""
    return [word, *(word[:n] + b"*" for n in STEM_BYTES if n < len(word))]


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, score), in order and disjoint.

    A segment is maximal if no part of it and no extension scores more.  Only positive weights are
    visited one by one, and each is merged at most once, so time is linear.
    """
    before = np.concatenate([[0.0], np.cumsum(weights)])
    # Candidates: start, end, total before the start, total at the end, nearest earlier candidate that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(weights > 0):
        start, left, right = int(at), before[at], before[at + 1]
        earlier = len(found) - 1
        while True:
            while earlier >= 0 and found[earlier][2] >= left:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][3] >= right:
                found.append((start, int(at) + 1, left, right, earlier))
                break
            start, _, left, _, back = found[earlier]
            del found[earlier:]
            earlier = back
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass(frozen=True)
class ToxicWords:
    """Weights of words and stems, the extreme-value rate of ordinary text, and the logistic calibration."""

    weights: dict[bytes, float]
    background: float
    decay: float = 1.0
    slope: float = 0.0
    offset: float = -1.0

    @cached_property
    def heads(self) -> set[bytes]:
        return {form[:STEM_BYTES[-1]].rstrip(b"*") for form in self.weights}

    def weigh(self, words: list[bytes]) -> np.ndarray:
        """The weight of each word; those without a lean, nearly all, weigh ``background``.

        So does a word right after itself: saying it again is no further evidence.
        """
        weights = np.full(len(words), self.background)
        for at, word in enumerate(words):
            if word[:STEM_BYTES[-1]] in self.heads and not (at and word == words[at - 1]):
                weights[at] = next((self.weights[f] for f in forms(word) if f in self.weights), self.background)
        return weights

    def passages(self, raw: bytes, max_chance: float = 0.2) -> list[tuple[int, int, float]]:
        """Significant segments as (first word, word after the last, surprise).

        In ordinary text of n words, the best segment reaches a score s with a chance of at most
        n * exp(-decay * s).  Surprise is minus the log of that bound; segments whose bound is above
        ``max_chance`` are left out.
        """
        words = split_words(raw)
        usual = np.log(max(len(words), 1))
        return [(start, end, self.decay * score - usual) for start, end, score in maximal_segments(self.weigh(words))
                if self.decay * score - usual >= -np.log(max_chance)]

    def evidence(self, raw: bytes) -> float:
        """Total surprise of a text's significant passages."""
        return sum(surprise for _, _, surprise in self.passages(raw))

    def score(self, texts: list[bytes]) -> np.ndarray:
        evidence = np.log1p(np.fromiter(map(self.evidence, texts), np.float64, len(texts)))
        return 1 / (1 + np.exp(-(self.slope * evidence + self.offset)))


def word_counts(texts: DataFrame) -> DataFrame:
    """Toxic and other texts that hold each word or stem, over rows of ``text`` and ``label``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                found[int(label > 0)].update({f for word in set(split_words(text.encode())) for f in forms(word)})
            words = list(found[0].keys() | found[1].keys())
            yield pd.DataFrame({"word": words, "other": [found[0][w] for w in words], "toxic": [found[1][w] for w in words]})

    return (texts.mapInPandas(count, "word binary, other long, toxic long")
            .groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))


def word_weights(counts: DataFrame, background: float, prior: float = 500.0, sure: float = 5.0) -> ToxicWords:
    """Log-odds of the words and stems that clearly lean to toxic texts.

    The prior spreads ``prior`` pseudo-counts over all words by their overall use.  A word counts if a
    likelihood-ratio test puts its lean ``sure`` standard deviations from none, which drops chance finds.
    """
    total = counts.agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).first()
    other, toxic = float(total["other"] or 0), float(total["toxic"] or 0)
    if not other or not toxic:
        return ToxicWords({}, background)
    expected = F.lit(prior) * (F.col("other") + F.col("toxic")) / (other + toxic)
    in_toxic, in_other = F.col("toxic") + expected, F.col("other") + expected
    odds = F.log(in_toxic / (F.lit(toxic + prior) - in_toxic)) - F.log(in_other / (F.lit(other + prior) - in_other))
    ratio = sum(F.when(F.col(kind) > 0, F.col(kind) * F.log(F.col(kind) / (F.col("toxic") + F.col("other")) / share))
                .otherwise(0.0) for kind, share in (("toxic", toxic / (toxic + other)), ("other", other / (toxic + other))))
    rows = (counts.where((2 * ratio >= sure ** 2) & (odds > 0))
            .select("word", odds.alias("odds"), (in_other / (other + prior)).alias("share")).orderBy("word").toPandas())
    odds = rows["odds"].to_numpy(float)
    return ToxicWords(dict(zip(map(bytes, rows["word"]), odds)), background,
                      decay_rate(np.append(odds, background), rows["share"].to_numpy(float)))


def decay_rate(weights: np.ndarray, shares: np.ndarray) -> float:
    """The positive root x of mean(exp(x * weight)) = 1 over ordinary words, at which chance maxima get rarer.

    The last weight is that of all words beside the given ``shares``.
    """
    shares = np.append(shares, max(0.0, 1 - shares.sum()))
    low, high = 1e-3, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if shares @ np.exp(np.minimum(middle * weights, 50)) < 1 else (low, middle)
    return low


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic curve, by Newton's method."""
    both, at = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(both @ at, -30, 30)))
        slope = both.T @ (p - y) + 0.1 * at
        at = at - np.linalg.solve((both * (p * (1 - p))[:, None]).T @ both + 0.1 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, background: float = -1.0) -> ToxicWords:
    """Fit on about ``max_rows`` labelled documents outside the held-out fold.

    Words without a clear lean weigh ``background``.  Without toxic or without other texts every
    document scores one half or less.
    """
    texts = saved(labelled_texts(docs, labels, "toxic", max_rows, HELD_OUT).drop("doc_id"), "toxicity-sample")
    words = word_weights(word_counts(texts), background)
    if not words.weights:
        return words

    @F.arrow_udf("double")
    def evidence(raw: pa.Array) -> pa.Array:
        return pa.array([float(np.log1p(words.evidence(text))) for text in raw.to_pylist()], pa.float64())

    rows = texts.select(evidence(F.col("text").cast("binary")).alias("x"), "label").toPandas()
    slope, offset = fit_logistic(rows["x"].to_numpy(), (rows["label"] > 0).to_numpy(float))
    return replace(words, slope=slope, offset=offset)


def toxicity_score(text: Column, words: ToxicWords) -> Column:
    """Probability that a text (null: empty) is toxic."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(words.score([raw or b"" for raw in texts.to_pylist()]))

    return scored(text.cast("binary"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, one row per input row; 0.5 and more predicts a toxic one."""
    docs = read_table(spark, base_dir, "documents")
    words = learn_toxicity(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"),
                         toxicity_score(F.col("text"), words).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

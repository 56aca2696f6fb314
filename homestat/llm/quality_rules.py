"""Quality rules: fixed minimum rules, then gradient-boosted trees over document statistics.

The trees are grown in numpy on a bounded sample of labelled rows and flattened into node arrays, so
a batch of documents is scored with one vectorised descent per tree level.  Chosen statistics are
monotone: more repetition or more symbols can never raise a document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.learning import labelled_texts
from homestat.llm.text_stats import COUNTS, FEATURES, describe_all, statistics
from homestat.sources.tables import read_table

# -1: the score may only fall as the statistic grows.
MONOTONE = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1}
MIN_WORDS = 50


@dataclass(frozen=True)
class Trees:
    """Node arrays of all trees, one row per tree; children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that each row is good."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - (2 ** self.depth - 1)]
        return total


def grow_tree(binned: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray, hessian: np.ndarray, signs: np.ndarray,
              depth: int, penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree on binned statistics: level by level, each node takes the split of largest gain.

    A split on a monotone statistic is allowed only if its two values are in order; both children then
    keep to their side of the middle value, which holds the order through deeper splits.
    """
    inner, n_features = 2 ** depth - 1, binned.shape[1]
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(len(binned), np.int64)
    for k in range(inner):
        rows = node == k
        low[2 * k + 1:2 * k + 3], high[2 * k + 1:2 * k + 3] = low[k], high[k]
        best = (1e-6, None)
        for f in range(n_features):
            if not len(edges[f]) or not rows.any():
                continue
            sums = [np.cumsum(np.bincount(binned[rows, f], weights=w[rows], minlength=len(edges[f]) + 1))
                    for w in (gradient, hessian)]
            (g, h), (g_all, h_all) = (s[:-1] for s in sums), (s[-1] for s in sums)
            left = np.clip(-g / (h + penalty), low[k], high[k])
            right = np.clip(-(g_all - g) / (h_all - h + penalty), low[k], high[k])
            gain = g * g / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all ** 2 / (h_all + penalty)
            gain = np.where(signs[f] * (right - left) < 0, 0, gain)
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                best = (gain[at], (f, at, (left[at] + right[at]) / 2))
        if best[1]:
            f, at, middle = best[1]
            feature[k], threshold[k] = f, edges[f][at]
            if signs[f]:
                (high if signs[f] > 0 else low)[2 * k + 1] = middle
                (low if signs[f] > 0 else high)[2 * k + 2] = middle
        node[rows] = 2 * k + 1 + (binned[rows, feature[k]] > np.searchsorted(edges[feature[k]], threshold[k]))
    leaf = node - inner
    g, h = (np.bincount(leaf, weights=w, minlength=inner + 1) for w in (gradient, hessian))
    return feature, threshold, np.clip(-g / (h + penalty), low[inner:], high[inner:])


def fit_trees(rows: np.ndarray, good: np.ndarray, monotone: dict[int, int], n_trees: int = 40, depth: int = 3,
              rate: float = 0.3, bins: int = 32) -> Trees:
    """Boost logistic-loss trees; without rows of both kinds every document scores 1."""
    if len(good) == 0 or good.min() == good.max():
        none = np.zeros((0, 1), np.int64)
        return Trees(none, none, none, depth, 20.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    signs = np.array([monotone.get(f, 0) for f in range(rows.shape[1])])
    share = good.mean()
    base = float(np.log(share / (1 - share)))
    total, trees = np.full(len(good), base), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        feature, threshold, value = grow_tree(binned, edges, p - good, p * (1 - p), signs, depth)
        trees.append((feature, threshold, rate * value))
        total = total + Trees(feature[None], threshold[None], rate * value[None], depth, 0.0).margin(rows)
    return Trees(*(np.stack(part) for part in zip(*trees)), depth, base)


def learn_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit the trees on about ``max_rows`` labelled documents."""
    sample = labelled_texts(docs, labels, "quality", max_rows)
    numbers = sample.select(statistics(F.col("text")).alias("x"), "label").toPandas()
    rows = np.stack(numbers["x"]) if len(numbers) else np.zeros((0, len(FEATURES)))
    return fit_trees(rows, numbers["label"].to_numpy(float), {FEATURES.index(name): s for name, s in MONOTONE.items()})


def judge(text: Column, rules: Trees) -> Column:
    """Struct of the base counts, ``base_failed``, the trees' ``score`` and ``kept`` for each text (null: empty)."""
    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS) + ", score double")
    def judged(texts: pa.Array) -> pa.Array:
        counts, numbers = describe_all(texts.to_pylist())
        score = 1 / (1 + np.exp(-rules.margin(numbers)))
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(score)], [*COUNTS, "score"])

    return judged(text.cast("binary"))


def apply_rules(docs: DataFrame, rules: Trees) -> DataFrame:
    """One row per document: its counts, whether it fails the base rules, and whether it is kept.

    A text fails the base rules with fewer than 50 words or with more than half its words in repeated
    3-word windows.  Null texts count as empty, so they fail.  Repeated rows are judged alike.
    """
    judged = docs.select("doc_id", judge(F.col("text"), rules).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & (F.col("score") >= 0.5)).alias("kept"), "score")


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document with rules learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return apply_rules(docs, learn_rules(docs, read_table(spark, base_dir, "labels")))

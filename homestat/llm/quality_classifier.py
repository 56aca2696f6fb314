"""Quality classifier: a kernel ridge score of document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel over the standardised statistics.  Each
partition sums its share of the normal equations, Spark adds the shares up, and only the small total
reaches the driver.  Isotonic regression on rows the fit has not seen turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.learning import in_fold, labelled_texts, saved
from homestat.llm.text_stats import FEATURES, describe_all, statistics
from homestat.sources.tables import read_table

HELD_OUT = (5, 0)
# Sums travel as integers of this unit, so their total does not depend on the order of partitions.
UNIT = 2.0 ** -24


@dataclass(frozen=True)
class KernelScore:
    """Standardisation, random features, ridge weights and the calibration curve of a fitted classifier."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos((np.clip((rows - self.mean) / self.scale, -5, 5)) @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; a slight slope keeps the order of rows within one calibration step."""
        raw = np.clip(self.features(rows) @ self.weights, -0.5, 1.5)
        return 0.98 * np.interp(raw, self.raw, self.probability) + 0.02 * (raw + 0.5) / 2


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Isotonic regression: the closest non-decreasing sequence, by pooling neighbours out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, wa, na), (b, wb, nb) = pools[-2:]
            pools[-2:] = [[(a * wa + b * wb) / (wa + wb), wa + wb, na + nb]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def normal_equations(rows: DataFrame, model: KernelScore) -> tuple[np.ndarray, np.ndarray]:
    """Sums of feature products and of features times labels over all rows of columns ``x`` and ``label``."""
    width = len(model.phases) + 1
    upper = np.triu_indices(width + 1)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            both = np.column_stack([model.features(np.stack(batch["x"])), batch["label"]]) if len(batch) else total[:0]
            total += both.T @ both
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "part": np.rint(total[upper] / UNIT).astype(np.int64)})

    cells = rows.mapInPandas(partial, "cell long, part long").groupBy("cell").agg(F.sum("part").alias("part")).toPandas()
    total = np.zeros((width + 1, width + 1))
    total[upper[0][cells["cell"]], upper[1][cells["cell"]]] = cells["part"] * UNIT
    total = np.maximum(total, total.T) if not len(cells) else total + np.triu(total, 1).T
    return total[:width, :width], total[:width, width]


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, n_features: int = 160,
                  penalty: float = 0.3, seed: int = 7) -> KernelScore:
    """Fit on about ``max_rows`` labelled documents outside the held-out fold.

    Four fifths of them give the ridge weights and the rest the calibration.  Without labelled rows
    every document scores about one half.
    """
    texts = labelled_texts(docs, labels, "quality", max_rows, HELD_OUT)
    rows = saved(texts.select(statistics(F.col("text")).alias("x"), "label",
                              (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")), "quality-sample")
    spread = rows.select(*(f(F.col("x")[i]).alias(f"{name}{i}") for i in range(len(FEATURES))
                           for name, f in (("mean", F.mean), ("std", F.stddev_pop)))).first()
    mean, scale = (np.array([spread[f"{name}{i}"] or 0.0 for i in range(len(FEATURES))]) for name in ("mean", "std"))
    random = np.random.default_rng(seed)
    model = KernelScore(mean, np.where(scale > 1e-9, scale, 1.0), random.normal(0, 0.35, (len(FEATURES), n_features)),
                        random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1), np.array([0.0, 1.0]),
                        np.array([0.5, 0.5]))
    products, targets = normal_equations(rows.where(~F.col("calibrates")), model)
    fitted = KernelScore(*(getattr(model, name) for name in ("mean", "scale", "directions", "phases")),
                         np.linalg.solve(products + penalty * np.eye(len(products)), targets), model.raw, model.probability)
    return calibrated(fitted, rows.where("calibrates"))


def calibrated(model: KernelScore, rows: DataFrame, steps: int = 100) -> KernelScore:
    """Fit the calibration curve on counts of labels per step of the raw score."""
    @F.arrow_udf("int")
    def step(x: pa.Array) -> pa.Array:
        raw = model.features(np.array(x.to_pylist()).reshape(-1, len(FEATURES))) @ model.weights
        return pa.array(np.clip(np.floor(raw * steps), -steps // 2, 3 * steps // 2).astype(np.int32))

    found = rows.groupBy(step("x").alias("step")).agg(F.count("*").alias("n"), F.mean("label").alias("good")).toPandas()
    if found.empty:
        return model
    found = found.sort_values("step")
    curve = rising(found["good"].to_numpy(), found["n"].to_numpy(float))
    return KernelScore(model.mean, model.scale, model.directions, model.phases, model.weights,
                       (found["step"].to_numpy() + 0.5) / steps, curve)


def quality_score(text: Column, model: KernelScore) -> Column:
    """Probability that a text (null: empty) is of good quality."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(describe_all(texts.to_pylist())[1]))

    return scored(text.cast("binary"))


def keep_good(docs: DataFrame, model: KernelScore, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns as they are."""
    return docs.where(quality_score(F.col("text"), model) >= threshold)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 and more predicts good quality.

    One row per input row, null and empty texts included.
    """
    docs = read_table(spark, base_dir, "documents")
    model = learn_quality(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

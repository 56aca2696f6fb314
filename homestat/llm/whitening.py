"""Whitening of embeddings: rotate vectors onto their principal components and give each unit variance.

The components come from the centred scatter of the distinct vectors.  Its pivoted Cholesky factor is made
orthogonal by one-sided Jacobi rotations: each column then points along a component, and its squared length
is that component's scatter.  Spark sums the scatter; only a square matrix of the vectors' width reaches the
driver.  Vectors hold whole numbers, so means and distances from them are exact at any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.sources.files import saved


def whole_numbers(vector: Column, scale: float, offset: int = 0) -> Column:
    """``floor(scale * c) + offset`` of every entry; null for a vector that is null or has null or non-finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")) + F.lit(offset)))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor G of a positive semidefinite matrix, G @ G.T == matrix, with one column per rank.

    Each step takes the row with the most scatter left as its pivot and stops once only rounding errors are left.
    """
    left, factor = np.diag(matrix).copy(), np.zeros_like(matrix)
    smallest = len(matrix) * np.finfo(float).eps * max(left.max(initial=0), 0)
    for step in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= smallest:
            return factor[:, :step]
        column = np.where(np.isinf(left), 0, matrix[:, pivot] - factor[:, :step] @ factor[pivot, :step])
        factor[:, step] = column / np.sqrt(column[pivot])
        left -= factor[:, step] ** 2
        left[pivot] = -np.inf
    return factor


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Squared lengths (falling) and unit directions of the columns of ``factor``, rotated until all are orthogonal.

    A sweep meets every pair of columns once, in rounds of disjoint pairs that are rotated together.
    """
    width = factor.shape[1]
    columns = np.pad(factor, ((0, 0), (0, width % 2)))
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            one, two = order[:half], order[:half - 1:-1]
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            size = np.sqrt(aa * bb)
            cosine = np.divide(np.abs(ab), size, out=np.zeros(half), where=size > 0)
            worst = max(worst, cosine.max())
            turn = cosine > 1e-16
            ratio = np.divide(bb - aa, 2 * ab, out=np.zeros(half), where=turn)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cos = 1 / np.hypot(1, tangent)
            columns[:, one], columns[:, two] = cos * (a - tangent * b), cos * (tangent * a + b)
            order = np.r_[order[0], order[-1], order[1:-1]]
        if worst < len(factor) * np.finfo(float).eps:
            break
    lengths = (columns ** 2).sum(0)
    falling = np.argsort(-lengths, kind="stable")[:width]
    return lengths[falling], columns[:, falling] / np.sqrt(lengths[falling])


def summed_products(fit: DataFrame, values: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``v.T @ v`` over all batches of vectors, with ``v = values(batch)`` of ``width`` columns."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            v = values(matrix_of(batch.column(0)))
            total += v.T @ v
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(width), pa.int32()), "entries": pa.array(list(total))})

    rows = (fit.select("x").mapInArrow(products, "row int, entries array<double>").select("row", F.posexplode("entries"))
            .groupBy("row", "pos").agg(F.sum("col").alias("total")).collect())
    total = np.zeros((width, width))
    for row in rows:
        total[row["row"], row["pos"]] = row["total"]
    return total


def matrix_of(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1), np.int64)


OUTPUT = ("component int", "n long", "deviation decimal(38,0)", "whitened double", "explained double", "identity_error double")


def whiten(vectors: DataFrame, max_components: int = 16) -> DataFrame:
    """Coordinates of every vector on the leading principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers.  The components are fitted to the distinct
    vectors, all of them.  One row per input row and component, numbered from 1 by falling variance: ``n``
    distinct vectors, ``deviation`` (squared distance from their mean times n squared, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``, how far the covariance of the
    whitened distinct vectors is from the identity at most.

    Rows with a null ``x`` are left out, and so are vectors of another length than most have (of the longer of
    two equally frequent lengths).  Repeated rows appear as often as they occur.  Directions without variance
    are no components, so equal vectors only, or none, give no rows.
    """
    known = vectors.select("vec_id", "x").where("size(x) > 0")
    fit = saved(known.select("x").distinct(), "distinct-vectors")
    common = fit.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    nothing = known.where("false").select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, OUTPUT)))
    if common is None:
        return nothing
    width, n = common["width"], common["n"]
    fit, known = fit.where(F.size("x") == width), known.where(F.size("x") == width)
    by_place = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    sums = np.array([row["total"] for row in sorted(by_place, key=lambda row: row["pos"])], np.int64)

    def off_mean(x: np.ndarray) -> np.ndarray:
        return n * x - sums

    scatter = summed_products(fit, lambda x: off_mean(x) / n, width)
    lengths, directions = jacobi(pivoted_cholesky(scatter))
    variances = lengths[:max_components] / n
    project = directions[:, :max_components] / np.sqrt(variances)
    kept = len(variances)
    if not kept:
        return nothing
    covariance = summed_products(fit, lambda x: off_mean(x) / n @ project, kept) / n
    error = float(np.abs(covariance - np.eye(kept)).max(initial=0))
    explained = (variances * n / np.trace(scatter)).tolist()

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def place(x: pa.Array) -> pa.Array:
        off = off_mean(matrix_of(x))
        # Squares may exceed 64 bits when there are very many vectors: add them as Python's integers then.
        fits = np.abs(off).max(initial=0) < np.sqrt(2.0 ** 62 / width)
        squares = (off ** 2).sum(1) if fits else (off.astype(object) ** 2).sum(1)
        return pa.StructArray.from_arrays([pa.array(squares.tolist(), pa.decimal128(38, 0)),
                                           pa.array(list(off / n @ project), pa.list_(pa.float64()))], ["deviation", "whitened"])

    placed = known.select("vec_id", place("x").alias("at")).select("vec_id", "at.deviation", F.posexplode("at.whitened"))
    share = F.element_at(F.array(*map(F.lit, explained)), F.col("component"))
    return (placed.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                          F.col("col").alias("whitened"))
            .select("*", share.alias("explained"), F.lit(error).alias("identity_error")))

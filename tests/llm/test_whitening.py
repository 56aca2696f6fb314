"""Whitening against NumPy's eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from homestat.llm.whitening import jacobi, pivoted_cholesky, whiten, whole_numbers


def test_cholesky_and_jacobi_give_eigenvectors():
    rng = np.random.default_rng(1)
    for rows, width, rank in ((200, 7, 7), (50, 8, 3), (10, 1, 1), (5, 4, 0)):
        x = rng.normal(size=(rows, rank)) @ rng.normal(size=(rank, width)) * np.logspace(0, 4, width)
        scatter = x.T @ x
        factor = pivoted_cholesky(scatter)
        assert factor.shape[1] == rank
        np.testing.assert_allclose(factor @ factor.T, scatter, atol=1e-9 * max(scatter.max(), 1))
        lengths, directions = jacobi(factor)
        np.testing.assert_allclose(lengths, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-6)
        np.testing.assert_allclose(directions.T @ directions, np.eye(rank), atol=1e-10)


def whitened(spark, rows, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")  # a column named like a result
    return whiten(vectors.select("vec_id", whole_numbers(F.col("embedding"), 64, 1_000_000).alias("x"), "n"), **options).toPandas()


def test_whiten_equals_numpy(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    copies = [(1000 + i, x[0].tolist(), None) for i in range(200)] + [(7, x[7].tolist(), "a"), (None, x[8].tolist(), "a")]
    odd = [(2000, None, "a"), (2001, [1.0, None, 1.0, 1.0, 1.0], "a"), (2002, [float("nan")] * 5, "a"),
           (2003, [float("-inf")] * 5, "a"), (2004, [1.0, 2.0], "a"), (2005, [], "a")]
    got = whitened(spark, rows + copies + odd, max_components=3)
    assert len(got) == 3 * (300 + 202) and got["n"].eq(300).all()

    whole = np.floor(64 * x.astype(float)).astype(int)
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    table = got[got["vec_id"].between(0, 299)].drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component")
    found = table["whitened"].to_numpy()
    np.testing.assert_allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    np.testing.assert_allclose(table["explained"].iloc[0], values[:-4:-1] / values.sum(), rtol=1e-9)
    exact = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in table["deviation"][1]] == exact.tolist()
    assert got["identity_error"].max() < 1e-9


def test_without_variance_there_are_no_components(spark):
    assert whitened(spark, []).empty
    assert whitened(spark, [(1, None, "a")]).empty
    assert whitened(spark, [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")]).empty

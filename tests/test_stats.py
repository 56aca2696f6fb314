"""Distribution statistics against hand-worked values and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from homestat.operators import stats


def _values(spark, xs, name="x"):
    return spark.createDataFrame([(name, float(x)) for x in xs], "column_name string, value double")


def test_summary_known_values(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 1.0, 2.0), (3.0, 1.0, None), (10.0, None, None)],
                               "a double, b double, c double")
    rows = {r.column_name: r for r in stats.numeric_summary(df, ["a", "b", "c"], "Sold").collect()}
    assert rows["a"].median == 2.5 and rows["a"].p95 == 8.95 and rows["a"].skewness == 1.7636
    assert rows["b"].skewness == 0.0
    assert rows["c"].skewness is None and rows["c"]["count"] == 2


def test_histogram_widens_a_single_value(spark):
    out = stats.equal_width_histogram(_values(spark, [5, 5]), ["column_name"], 2).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in out] == [(1, 4.5, 5.0, 0), (2, 5.0, 5.5, 2)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_histogram_matches_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    xs = np.concatenate([rng.normal(100, 30, 400).round(1), [0.0, 250.0, 250.0, 13.7]])
    out = stats.equal_width_histogram(_values(spark, xs), ["column_name"], 60).collect()
    counts, edges = np.histogram(xs, bins=60)
    assert [r["count"] for r in out] == counts.tolist()
    assert np.allclose([r.lower for r in out], edges[:-1]) and np.allclose([r.upper for r in out], edges[1:])
    assert sum(r["count"] for r in out) == len(xs)


def test_trim_and_boxplot(spark):
    xs = list(range(1, 101)) + [1000]
    kept = stats.trim_upper_quantile(_values(spark, xs), ["column_name"], 0.99)
    values = sorted(r.value for r in kept.collect())
    assert values[-1] <= np.quantile(xs, 0.99) and len(values) == 100
    box = stats.boxplot_stats(kept, ["column_name"]).collect()[0]
    q1, q3 = np.quantile(values, [0.25, 0.75])
    assert (box.q1, box.q3) == (q1, q3)
    assert box.whisker_low == 1.0 and box.whisker_high == 100.0 and box.outliers == 0


def test_approx_quantiles_within_rank_bound(spark):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.integers(0, 50, 3000), rng.normal(500, 100, 2000).round()])
    probs = (0.25, 0.5, 0.75, 0.95, 0.99)
    out = stats.approx_quantiles(_values(spark, xs), ["column_name"], probs, [f"q{i}" for i in range(5)]).collect()[0]
    srt = np.sort(xs)
    n = len(xs)
    for i, p in enumerate(probs):
        v = out[f"q{i}"]
        lo, hi = np.searchsorted(srt, v, "left"), np.searchsorted(srt, v, "right")
        assert v in srt and lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_results_do_not_depend_on_partitioning(spark):
    xs = np.random.default_rng(3).normal(0, 1, 500)
    base = _values(spark, xs)
    one = stats.equal_width_histogram(base.coalesce(1), ["column_name"], 20).collect()
    many = stats.equal_width_histogram(base.repartition(7), ["column_name"], 20).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]


@pytest.mark.parametrize("n,accuracy", [(7, 10000), (1000, 10000), (60000, 1000), (120000, 200)])
def test_exact_quantiles_match_numpy(spark, n, accuracy):
    rng = np.random.default_rng(n)
    xs = np.concatenate([rng.normal(0, 1, n // 2), rng.integers(0, 20, n - n // 2).astype(float)])
    probs = [0.0, 0.25, 0.5, 0.95, 0.99, 1.0]
    df = spark.createDataFrame([("a", float(v)) for v in xs] + [("b", 5.0)], "g string, value double")
    out = {r.g: r for r in stats.exact_quantiles(df, ["g"], probs, [f"q{i}" for i in range(6)], accuracy).collect()}
    want = np.quantile(xs, probs)
    assert np.allclose([out["a"][f"q{i}"] for i in range(6)], want, rtol=1e-12, atol=1e-12)
    assert [out["b"][f"q{i}"] for i in range(6)] == [5.0] * 6


def test_exact_quantiles_null_key_and_hot_group(spark):
    rng = np.random.default_rng(21)
    hot = rng.normal(10, 3, 5000)
    rows = [("hot", float(v)) for v in hot] + [(None, 1.0), (None, 3.0), ("cold", 2.0)]
    df = spark.createDataFrame(rows, "g string, value double")
    out = {r.g: r for r in stats.exact_quantiles(df, ["g"], [0.5, 0.9], ["m", "p90"], accuracy=500).collect()}
    assert out[None].m == 2.0 and out["cold"].p90 == 2.0
    assert np.isclose(out["hot"].m, np.median(hot), rtol=0, atol=1e-12)
    assert np.isclose(out["hot"].p90, np.quantile(hot, 0.9), rtol=0, atol=1e-12)


def test_summarise_gives_aggregates_and_quantiles_per_group(spark):
    rows = [("a", 1.0, None), ("a", 2.0, None), ("a", 6.0, None), (None, 4.0, 8.0), (None, None, 9.0), ("b", None, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    found = stats.summarise(df, ["g"], [F.count(F.lit(1)).alias("rows")], {"qx": F.col("x"), "qy": F.col("y")}, [0.5, 0.75])
    assert {r.g: (r["rows"], r.qx, r.qy) for r in found.collect()} == {
        "a": (3, [2.0, 4.0], None), None: (2, [4.0, 4.0], [8.5, 8.75]), "b": (1, None, None)}


def test_summarise_of_an_empty_table(spark):
    df = spark.createDataFrame([], "x double")
    whole = stats.summarise(df, [], [F.count("x").alias("n")], {"q": F.col("x")}, [0.5]).collect()
    assert [tuple(r) for r in whole] == [(0, None)]

"""Distribution statistics: summaries, quantile trims, equal-width histograms, box plots.

Exact quantiles interpolate linearly at rank (n-1)p (the rule of NumPy and DuckDB's
``quantile_cont``) and are computed by ``summarise`` in two passes with bounded memory per
task, so a group holding a large share of the rows is never gathered whole into one task.
``approx_quantiles`` uses mergeable sketches (``percentile_approx``) whose size does not
depend on the data, for dashboards at scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.functions.flags import quote
from homestat.functions.numeric import repaired_double, round_half_even
from homestat.sources.files import saved


def long_values(df: DataFrame, columns, keys: dict[str, str] | None = None) -> DataFrame:
    """Stack the present ``columns`` of ``df`` into ``(keys..., column_name, value)``.

    Values are repaired to double (plain-decimal text, NaN as null); nulls are dropped.
    Columns absent from ``df`` are skipped.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    present = [c for c in columns if c in types]
    keys = keys or {}
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), repaired_double(quote(c), types[c]).alias("value"))
                      for c in present])
    return (df.select(*[F.lit(v).alias(k) for k, v in keys.items()], F.inline(items))
            .where(F.col("value").isNotNull()))


def adjusted_skewness(n: Column, skew: Column, lo: Column, hi: Column) -> Column:
    """Bias-adjusted sample skewness G1 from Spark's population skewness g1.

    ``G1 = g1 * sqrt(n (n - 1)) / (n - 2)``; null below 3 values, 0 when all values are equal.
    """
    n = n.cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(lo == hi, F.lit(0.0))
            .otherwise(skew * F.sqrt(n * (n - 1)) / (n - 2)))


SUMMARY_PROBS = (0.5, 0.25, 0.75, 0.95)


def numeric_summary(df: DataFrame, columns, feed: str) -> DataFrame:
    """Count, mean, median, sample std, min, p25, p75, p95, max (2 dp) and skewness (4 dp) of each column."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    present = [c for c in columns if c in types]
    values = df.select(*[repaired_double(quote(c), types[c]).alias(f"v{i}") for i, c in enumerate(present)])
    aggs = []
    for i in range(len(present)):
        v = F.col(f"v{i}")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.skewness(v).alias(f"sk{i}")]
    row = summarise(values, [], aggs, {f"q{i}": F.col(f"v{i}") for i in range(len(present))}, SUMMARY_PROBS)
    r2 = lambda x: round_half_even(x, 2)
    structs = []
    for i, c in enumerate(present):
        n, q, lo, hi = (F.col(f"{name}{i}") for name in ("n", "q", "lo", "hi"))
        structs.append(F.struct(
            F.lit(feed).alias("feed"), F.lit(c).alias("column_name"), n.alias("count"),
            r2(F.col(f"mean{i}")).alias("mean"), r2(q[0]).alias("median"), r2(F.col(f"sd{i}")).alias("std"),
            r2(lo).alias("min"), r2(q[1]).alias("p25"), r2(q[2]).alias("p75"), r2(q[3]).alias("p95"), r2(hi).alias("max"),
            round_half_even(adjusted_skewness(n, F.col(f"sk{i}"), lo, hi), 4).alias("skewness")))
    return row.select(F.inline(F.array(*structs)))


def trim_upper_quantile(values: DataFrame, keys: list[str], q: float) -> DataFrame:
    """Remove (not clip) values above the ``q`` quantile of their group.

    The cut-off table has one row per group of a fixed column list, so it is broadcast
    and the values are filtered in place.
    """
    cut = exact_quantiles(values, keys, [q], ["_cut"])
    return values.join(F.broadcast(cut), keys).where(F.col("value") <= F.col("_cut")).drop("_cut")


def _edge(k: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Edge ``k`` of ``bins`` equal bins over [lo, hi]: ``lo + k * step``, the last exactly ``hi``."""
    step = (hi - lo) / F.lit(float(bins))
    return F.when(k == bins, hi).otherwise(k.cast("double") * step + lo)


def equal_width_histogram(values: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max] of each group, empty bins included.

    Bins are half-open [lower, upper) except the last, which is closed; when min = max
    the range widens to [v - 0.5, v + 0.5].  Bin assignment is checked against the edges
    themselves, so a value on an edge always lands in the bin that starts there.
    """
    rng = values.groupBy(*keys).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    same = F.col("_min") == F.col("_max")
    rng = rng.select(*keys, F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
                     F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    lo, hi, x = F.col("_lo"), F.col("_hi"), F.col("value")
    guess = ((x - lo) / (hi - lo) * F.lit(float(bins))).cast(T.IntegerType())
    guess = F.when(guess >= bins, F.lit(bins - 1)).otherwise(guess)
    binned = (values.join(F.broadcast(rng), keys)
              .withColumn("_i", guess)
              .withColumn("_i", F.when(x < _edge(F.col("_i"), lo, hi, bins), F.col("_i") - 1).otherwise(F.col("_i")))
              .withColumn("_i", F.when((x >= _edge(F.col("_i") + 1, lo, hi, bins)) & (F.col("_i") != bins - 1),
                                       F.col("_i") + 1).otherwise(F.col("_i"))))
    counts = binned.groupBy(*keys, (F.col("_i") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = rng.select(*keys, lo, hi, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    spine = spine.select(*keys, "bin", _edge(F.col("bin") - 1, lo, hi, bins).alias("lower"),
                         _edge(F.col("bin"), lo, hi, bins).alias("upper"))
    return (spine.join(counts, keys + ["bin"], "left")
            .select(*keys, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).alias("count"))
            .orderBy(*keys, "bin"))


def boxplot_stats(values: DataFrame, keys: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within ``whisker`` IQR, and the outlier count."""
    quart = exact_quantiles(values, keys, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - whisker * iqr, F.col("q3") + whisker * iqr
    x = F.col("value")
    joined = values.join(F.broadcast(quart), keys)
    return (joined.groupBy(*keys, "q1", "median", "q3")
            .agg(F.min(F.when(x >= low_fence, x)).alias("whisker_low"),
                 F.max(F.when(x <= high_fence, x)).alias("whisker_high"),
                 F.count_if((x < low_fence) | (x > high_fence)).alias("outliers"))
            .orderBy(*keys))


def approx_quantiles(values: DataFrame, keys: list[str], probs, names, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quantiles per group: each result is a value of the group whose rank is
    within ``n / accuracy`` of the exact rank.  Sketches merge map-side, so a hot group
    costs no more memory than a small one.
    """
    agg = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"),
                                    F.percentile_approx("value", list(probs), accuracy).alias("_q"))
    return agg.select(*keys, "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _sketch(value: Column, probs, accuracy: int) -> Column:
    """Count of the values and, from a mergeable sketch, a value below and one above each quantile."""
    margin = 3.0 / accuracy
    edges = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    return F.struct(F.count(value).alias("n"), F.percentile_approx(value, edges, accuracy).alias("edges"))


def summarise(df: DataFrame, keys: list[str], aggs: list[Column], measures: dict[str, Column], probs,
              accuracy: int = 20_000) -> DataFrame:
    """Aggregates and exact quantiles per group, reading ``df`` twice at any size.

    One row per group with ``keys``, ``aggs`` and, under each name of ``measures``, an array of that
    measure's quantiles at ``probs`` (linear interpolation at rank (n-1)p; null without values).
    Null keys form their own group; without keys the whole table is one group.

    The first pass computes ``aggs`` and a sketch of each measure.  The sketch is off by at most
    ``n / accuracy`` ranks, so it gives a narrow range of values around each quantile.  The second pass
    counts the values below and above that range and the distinct values inside it, about
    ``6 n / accuracy`` of them, whose running counts lead to the wanted ranks.  No task ever holds
    the values of a large group.  A range that misses its rank fails the job instead of
    returning a wrong value.

    The result of the first pass is written, so Spark knows its size and broadcasts it only
    when it is small.
    """
    probs = list(probs)
    key = F.struct(F.lit(0).alias("_all"), *[F.col(quote(k)) for k in keys]).alias("_key")
    aggs = [*aggs, *[_sketch(v, probs, accuracy).alias(m) for m, v in measures.items()]]
    # Without keys even an empty table gives one row.
    first = saved(df.groupBy(key).agg(*aggs) if keys else df.agg(*aggs).select(key, "*"), "group-sketches")
    ranges = [F.struct(F.lit(m).alias("_m"), F.lit(i).alias("_i"), F.col(m)["edges"][i].alias("_lo"),
                       F.col(m)["edges"][i + len(probs)].alias("_hi"), ((F.col(m)["n"] - 1) * F.lit(p)).alias("_pos"))
              for m in measures for i, p in enumerate(probs)]
    stacked = F.array(*[F.struct(F.lit(m).alias("_m"), v.cast("double").alias("_x")) for m, v in measures.items()])
    values = df.select(key, F.inline(stacked)).where(F.col("_x").isNotNull())
    ranges = first.select("_key", F.inline(F.array(*ranges))).groupBy("_key", "_m").agg(
        F.collect_list(F.struct("_i", "_lo", "_hi", "_pos")).alias("_ranges"))

    x, end = F.col("_x"), F.col("_end")
    side = F.when(x < F.col("_lo"), -1).when(x > F.col("_hi"), 1).otherwise(0)
    counted = (ranges.join(values, ["_key", "_m"]).select("_key", "_m", "_x", F.inline("_ranges"))
               .groupBy("_key", "_m", "_i", "_pos", side.alias("_side"), F.when(side == 0, x).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c"), F.min("_x").alias("_min"), F.max("_x").alias("_max")))
    order = Window.partitionBy("_key", "_m", "_i").orderBy("_side", "_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_end", F.sum("_c").over(order) - 1)

    def value_at(rank: Column) -> Column:
        begin = end - F.col("_c") + 1
        return F.max(F.when(rank.between(begin, end), F.when(F.col("_side") == 0, F.col("_v"))
                            .when(rank == end, F.col("_max")).when(rank == begin, F.col("_min"))))

    pos = F.col("_pos")
    low, high = F.floor(pos), F.ceil(pos)
    found = ranked.groupBy("_key", "_m", "_i", "_pos").agg(value_at(low).alias("_v0"), value_at(high).alias("_v1"))
    missed = F.raise_error(F.lit("quantile range missed its rank")).cast("double")
    quantile = (F.when(F.col("_v0").isNull() | F.col("_v1").isNull(), missed).when(low == high, F.col("_v0"))
                .otherwise((high - pos) * F.col("_v0") + (pos - low) * F.col("_v1")))
    named = F.struct(F.concat_ws(" ", "_m", "_i").alias("name"), quantile.alias("quantile"))
    exact = found.groupBy("_key").agg(F.map_from_entries(F.collect_list(named)).alias("_exact"))
    arrays = [F.when(F.col("_exact")[f"{m} 0"].isNotNull(), F.array(*[F.col("_exact")[f"{m} {i}"] for i in range(len(probs))]))
              .alias(m) for m in measures]
    others = [c for c in first.columns if c not in measures and c != "_key"]
    return (first.drop(*measures).join(exact, "_key", "left")
            .select(*[F.col("_key")[k].alias(k) for k in keys], *others, *arrays))


def exact_quantiles(values: DataFrame, keys: list[str], probs, names, accuracy: int = 20_000) -> DataFrame:
    """Exact quantiles of ``value`` per group, one column per name; see :func:`summarise`."""
    found = summarise(values, keys, [], {"_q": F.col("value")}, probs, accuracy)
    return found.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])

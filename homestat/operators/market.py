"""Market measures over cleaned feeds: price centre, days on market, sale-to-list, price
changes, county and segment summaries, and the headline answers.

Global measures are written as *parts*: aggregates, measures that need exact quantiles, and
final expressions over their results.  A report runs one part on its own; the headline
answers run several parts together, in the same two passes over the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestat.functions.flags import quote
from homestat.functions.numeric import pct, round_half_even
from homestat.operators import stats


QUANTILES = (0.5, 0.75, 0.95)


@dataclass
class Part:
    """Aggregates, measures whose exact ``QUANTILES`` are needed, and named final values derived from both."""
    aggs: list[Column] = field(default_factory=list)
    measures: dict[str, Column] = field(default_factory=dict)
    finals: dict[str, Column] = field(default_factory=dict)

    def run(self, df: DataFrame, leading: dict[str, Column] | None = None) -> DataFrame:
        named = (leading or {}) | self.finals
        return _one_row(df, [self]).select(*[c.alias(n) for n, c in named.items()])


def _one_row(df: DataFrame, parts: list[Part]) -> DataFrame:
    aggs = [a for part in parts for a in part.aggs]
    measures = {name: value for part in parts for name, value in part.measures.items()}
    return stats.summarise(df, [], aggs, measures, QUANTILES) if measures else df.agg(*aggs)


def _c(name: str) -> Column:
    return F.col(name)


def price_center_part(price: str, positive_only: bool, p: str = "pc") -> Part:
    """Median and mean price (2 dp).  ``positive_only`` keeps prices > 0 only."""
    v = F.col(quote(price))
    if positive_only:
        v = F.when(v > 0, v)
    return Part(
        [F.count(v).alias(f"{p}_n"), F.avg(v).alias(f"{p}_mean")], {f"{p}_q": v},
        {"values": _c(f"{p}_n"), "median": round_half_even(_c(f"{p}_q")[0], 2),
         "mean": round_half_even(_c(f"{p}_mean"), 2)})


def days_on_market_part(non_negative: bool, p: str = "dom") -> Part:
    """Median, mean, p75 and p95 days on market (1 dp).  ``non_negative`` drops negatives."""
    v = F.col("DaysOnMarket")
    if non_negative:
        v = F.when(v >= 0, v)
    r1 = lambda x: round_half_even(x, 1)
    q = _c(f"{p}_q")
    return Part(
        [F.count(v).alias(f"{p}_n"), F.avg(v).alias(f"{p}_mean")], {f"{p}_q": v},
        {"values": _c(f"{p}_n"), "median": r1(q[0]), "mean": r1(_c(f"{p}_mean")), "p75": r1(q[1]), "p95": r1(q[2])})


def sale_to_list_part(p: str = "stl") -> Part:
    """Shares of sales above, below and at list price, and the median sale-to-list %."""
    both = (F.col("ClosePrice") > 0) & (F.col("ListPrice") > 0)
    ratio = F.when(both, F.col("ClosePrice") / F.col("ListPrice"))
    n = _c(f"{p}_n")
    return Part(
        [F.count(ratio).alias(f"{p}_n"), F.count_if(ratio > 1).alias(f"{p}_above"),
         F.count_if(ratio < 1).alias(f"{p}_below"), F.count_if(ratio == 1).alias(f"{p}_at")], {f"{p}_q": ratio},
        {"pairs": n, "pct_above": pct(_c(f"{p}_above"), n), "pct_below": pct(_c(f"{p}_below"), n),
         "pct_at": pct(_c(f"{p}_at"), n), "median_ratio_pct": round_half_even(_c(f"{p}_q")[0] * 100, 2)})


def price_change_part(p: str = "chg", band: float = 0.5) -> Part:
    """Shares of snapshots with reduced, raised and unchanged asking price, and the median change %."""
    both = (F.col("ListPrice") > 0) & (F.col("OriginalListPrice") > 0)
    change = F.when(both, (F.col("ListPrice") - F.col("OriginalListPrice")) / F.col("OriginalListPrice") * 100)
    n = _c(f"{p}_n")
    reduced, increased = F.count_if(change < -band), F.count_if(change > band)
    return Part(
        [F.count(change).alias(f"{p}_n"), reduced.alias(f"{p}_red"), increased.alias(f"{p}_inc")], {f"{p}_q": change},
        {"pairs": n, "pct_reduced": pct(_c(f"{p}_red"), n), "pct_increased": pct(_c(f"{p}_inc"), n),
         "pct_unchanged": pct(n - _c(f"{p}_red") - _c(f"{p}_inc"), n),
         "median_change": round_half_even(_c(f"{p}_q")[0], 4)})


def conformance_part(column: str = "PropertyType", value: str = "Residential", p: str = "cf") -> Part:
    """Whether every non-null category equals ``value``, its share, and the other rows."""
    c = F.col(quote(column))
    rows = _c(f"{p}_rows")
    return Part(
        [F.count(F.lit(1)).alias(f"{p}_rows"), F.count_if(c == F.lit(value)).alias(f"{p}_match"),
         F.bool_and(F.when(c.isNotNull(), c == F.lit(value))).alias(f"{p}_all")], {},
        {"all_residential": F.coalesce(_c(f"{p}_all"), F.lit(True)),
         "residential_share_pct": pct(_c(f"{p}_match"), rows),
         "non_residential_rows": rows - _c(f"{p}_match")})


def inverted_dates_part(p: str = "inv") -> Part:
    """Rows whose close date precedes the listing contract date (both parsed)."""
    return Part([F.count_if(F.col("CloseDate") < F.col("ListingContractDate")).alias(f"{p}_n")], {},
                {"inverted_rows": _c(f"{p}_n")})


def fuse(df: DataFrame, parts: dict[str, Part]) -> DataFrame:
    """Run several parts together, reading ``df`` once, or twice if any needs quantiles.

    Returns one row; the final ``name`` of the part under ``key`` becomes ``key__name``.
    """
    finals = [c.alias(f"{key}__{n}") for key, part in parts.items() for n, c in part.finals.items()]
    return _one_row(df, list(parts.values())).select(*finals)


def metric_table(one_row: DataFrame, metrics: list[tuple[str, str]]) -> DataFrame:
    """Reshape a one-row result into ``(metric, value double)`` rows: (label, column) pairs."""
    structs = [F.struct(F.lit(label).alias("metric"), F.col(col).cast("double").alias("value"))
               for label, col in metrics]
    return one_row.select(F.inline(F.array(*structs)))


def county_price_stats(df: DataFrame, price: str, positive_only: bool, feed: str) -> DataFrame:
    """Per non-null county: usable prices, median and mean (0 dp), ordered by the unrounded median.

    Carries ``_median`` (unrounded) for ranking.
    """
    v = F.col(quote(price))
    if positive_only:
        v = F.when(v > 0, v)
    rows = df.where(F.col("CountyOrParish").isNotNull())
    found = stats.summarise(rows, ["CountyOrParish"], [F.count(v).alias("transactions"), F.avg(v).alias("_mean")],
                            {"_q": v}, [0.5])
    median = F.col("_q")[0]
    return found.select(F.lit(feed).alias("feed"), "CountyOrParish", "transactions",
                        round_half_even(median, 0).alias("median_price"),
                        round_half_even(F.col("_mean"), 0).alias("mean_price"), median.alias("_median"))


def rank_counties(stats: DataFrame, k: int = 10, bottom: bool = False) -> DataFrame:
    """First (or last) ``k`` counties per feed in median-descending order, ranked 1..k.

    The window runs over the per-county aggregate, partitioned by feed.
    """
    order = [F.desc_nulls_last("_median"), F.asc("CountyOrParish")]
    if not bottom:
        w = Window.partitionBy("feed").orderBy(*order)
        ranked = stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    else:
        reverse = Window.partitionBy("feed").orderBy(F.asc_nulls_first("_median"), F.desc("CountyOrParish"))
        tail = stats.withColumn("_r", F.row_number().over(reverse)).where(F.col("_r") <= k)
        kept = F.count(F.lit(1)).over(Window.partitionBy("feed"))
        ranked = tail.withColumn("rank", (kept - F.col("_r") + 1).cast("int"))
    return (ranked.select("feed", F.col("rank").cast("int").alias("rank"), "CountyOrParish", "transactions",
                          "median_price", "mean_price")
            .orderBy("feed", "rank"))


def _segments(df: DataFrame, key: str) -> DataFrame:
    """Measures of :func:`segment_summary` per value of ``key``, and ``_rows``, the rows of each."""
    found = stats.summarise(df, [key], [F.count(F.lit(1)).alias("_rows"), F.count("ClosePrice").alias("record_count"),
                                        F.avg("DaysOnMarket").alias("avg_days_on_market"),
                                        F.avg("price_ratio").alias("avg_price_ratio")],
                            {"_price": F.col("ClosePrice"), "_sqft": F.col("price_per_sqft")}, [0.5])
    return found.select(quote(key), "record_count", F.col("_price")[0].alias("median_close_price"),
                        F.col("_sqft")[0].alias("median_price_per_sqft"), "avg_days_on_market", "avg_price_ratio", "_rows")


def segment_summary(df: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (null forms its own group): priced rows, medians and means."""
    return _segments(df, key).drop("_rows").orderBy(F.desc("record_count"), F.asc_nulls_last(quote(key)))


def top_segments(df: DataFrame, key: str, n: int = 15) -> DataFrame:
    """Summaries of the ``n`` non-null ``key`` values with most rows, by median price."""
    found = _segments(df.where(F.col(quote(key)).isNotNull()), key)
    return (top_k(found, [F.desc("_rows"), F.asc(quote(key))], n).drop("_rows")
            .orderBy(F.desc_nulls_last("median_close_price"), F.asc(quote(key))))


def year_built_counts(df: DataFrame, feed: str, lo: int = 1900, hi: int = 2026) -> DataFrame:
    """Rows per construction year within [lo, hi]."""
    y = F.col("YearBuilt")
    return (df.where(y.between(lo, hi)).groupBy(y).agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(feed).alias("feed"), "YearBuilt", "count").orderBy("YearBuilt"))


def representative_sample(df: DataFrame, columns, n: int = 15, seed: int = 42,
                          prefer: str = "DistrictName") -> DataFrame:
    """``min(n, rows)`` actual rows, repeatable for a seed, preferring rows with ``prefer`` set.

    Rows are ordered by (preferred first, seeded hash of the row identity) and the first
    ``n`` kept: a top-k that keeps at most ``n`` rows per task, never a full sort.  When at
    least ``n`` rows are preferred, all drawn rows are preferred ones.
    """
    ident = [c for c in ("ListingKey", "source_file", "CloseDate", "ClosePrice", "Latitude", "Longitude")
             if c in df.columns]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ident])
    return (df.orderBy(F.col(prefer).isNull(), h, *[F.asc_nulls_last(c) for c in ident])
            .limit(n).select(*[quote(c) for c in columns]))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (give a total order for repeatable results);
    a top-k keeps at most ``k`` rows per task, never a full sort."""
    return df.orderBy(*order).limit(k)


def tail_k(df: DataFrame, order: list[Column], reverse: list[Column], k: int) -> DataFrame:
    """The last ``k`` rows under ``order``, returned in that order.

    ``reverse`` is the same ordering flipped (including where nulls go)."""
    return df.orderBy(*reverse).limit(k).orderBy(*order)

"""Market and distribution reports over the cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.functions.numeric import repaired_double
from homestat.operators import market, stats
from homestat.plans.common import CLEANED_LISTINGS_SQL, CLEANED_SOLD_SQL, FEED_PRICE, cleaned, pct_sql, round_sql
from homestat.plans.ingest import union_all
from homestat.sources.files import saved
from homestat.sources.tables import FEEDS, LISTING, SOLD

# Fields whose distributions drive trims, histograms and box plots.
KEY_FIELDS = ("ClosePrice", "LivingArea", "DaysOnMarket", "ListPrice", "YearBuilt")
SUMMARY_COLUMNS = {
    SOLD: ("ClosePrice", "LivingArea", "DaysOnMarket", "ListPrice", "YearBuilt", "OriginalListPrice",
           "BedroomsTotal", "BathroomsTotalInteger"),
    LISTING: ("ListPrice", "OriginalListPrice", "LivingArea", "DaysOnMarket", "YearBuilt", "BedroomsTotal",
              "BathroomsTotalInteger", "LotSizeAcres", "LotSizeSquareFeet", "AssociationFee", "ParkingTotal",
              "GarageSpaces", "ClosePrice"),
}
# Listings describe asking prices, so negative days on market are placeholders there.
DOM_NON_NEGATIVE = {SOLD: False, LISTING: True}


def price_center(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Median and mean price per feed: sold close price, listing asking price (> 0 only)."""
    frames = []
    for feed in FEEDS:
        price, positive = FEED_PRICE[feed]
        part = market.price_center_part(price, positive)
        frames.append(part.run(cleaned(spark, base_dir, feed, as_of),
                               {"feed": F.lit(feed), "price_column": F.lit(price)}))
    return union_all(frames)


def days_on_market_stats(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Median, mean, p75 and p95 days on market per feed (listings exclude negatives)."""
    return union_all([market.days_on_market_part(DOM_NON_NEGATIVE[f]).run(cleaned(spark, base_dir, f, as_of),
                                                                           {"feed": F.lit(f)}) for f in FEEDS])


def sale_to_list_stats(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Share of sales above, below and at list price, and the median sale-to-list %."""
    return market.sale_to_list_part().run(cleaned(spark, base_dir, SOLD, as_of))


def listing_price_change_stats(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Share of listing snapshots reduced, raised or unchanged versus the original price."""
    return market.price_change_part().run(cleaned(spark, base_dir, LISTING, as_of))


def _county_stats(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    frames = []
    for feed in FEEDS:
        price, positive = FEED_PRICE[feed]
        frames.append(market.county_price_stats(cleaned(spark, base_dir, feed, as_of), price, positive, feed))
    return union_all(frames)


def county_price_stats(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Median, mean and count of prices per county and feed, ranked by median."""
    return (_county_stats(spark, base_dir, as_of)
            .orderBy("feed", F.desc_nulls_last("_median"), "CountyOrParish")
            .select("feed", "CountyOrParish", "transactions", "median_price", "mean_price"))


def top_counties_by_median_price(spark: SparkSession, base_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The ``k`` counties with the highest median price per feed."""
    return market.rank_counties(_county_stats(spark, base_dir, as_of), k)


def bottom_counties_by_median_price(spark: SparkSession, base_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The ``k`` counties with the lowest median price per feed (no usable price counts as lowest)."""
    return market.rank_counties(_county_stats(spark, base_dir, as_of), k, bottom=True)


SOLD_ANSWERS = (
    ("Residential share %", "cf__residential_share_pct"),
    ("Non-residential rows", "cf__non_residential_rows"),
    ("Median ClosePrice", "pc__median"),
    ("Mean ClosePrice", "pc__mean"),
    ("Median DaysOnMarket", "dom__median"),
    ("Mean DaysOnMarket", "dom__mean"),
    ("P75 DaysOnMarket", "dom__p75"),
    ("P95 DaysOnMarket", "dom__p95"),
    ("% Sold Above List", "stl__pct_above"),
    ("% Sold Below List", "stl__pct_below"),
    ("% Sold At List", "stl__pct_at"),
    ("Median Sale-to-List %", "stl__median_ratio_pct"),
    ("CloseDate before ListingDate (bad)", "inv__inverted_rows"),
)
LISTING_ANSWERS = (
    ("Residential share %", "cf__residential_share_pct"),
    ("Non-residential rows", "cf__non_residential_rows"),
    ("Median ListPrice", "pc__median"),
    ("Mean ListPrice", "pc__mean"),
    ("Median DaysOnMarket", "dom__median"),
    ("Mean DaysOnMarket", "dom__mean"),
    ("P75 DaysOnMarket", "dom__p75"),
    ("P95 DaysOnMarket", "dom__p95"),
    ("% Price Reduced", "chg__pct_reduced"),
    ("% Price Increased", "chg__pct_increased"),
    ("% Price Unchanged", "chg__pct_unchanged"),
    ("Median Price Change %", "chg__median_change"),
)


def sold_market_answers(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Headline sold-market results as (metric, value), computed together."""
    parts = {"cf": market.conformance_part(), "pc": market.price_center_part("ClosePrice", False),
             "dom": market.days_on_market_part(False), "stl": market.sale_to_list_part(),
             "inv": market.inverted_dates_part()}
    answers = market.metric_table(market.fuse(cleaned(spark, base_dir, SOLD, as_of), parts), list(SOLD_ANSWERS))
    return saved(answers, "sold-answers")


def listings_market_answers(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Headline listing-market results as (metric, value), computed together."""
    parts = {"cf": market.conformance_part(), "pc": market.price_center_part("ListPrice", True),
             "dom": market.days_on_market_part(True), "chg": market.price_change_part()}
    answers = market.metric_table(market.fuse(cleaned(spark, base_dir, LISTING, as_of), parts), list(LISTING_ANSWERS))
    return saved(answers, "listings-answers")


def numeric_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Distribution statistics of the key numeric fields of each feed."""
    return union_all([stats.numeric_summary(cleaned(spark, base_dir, f, as_of), SUMMARY_COLUMNS[f], f)
                      for f in FEEDS])


def _key_values(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Values of the key fields of both feeds, written once since trims and reports read them several times."""
    return saved(union_all([stats.long_values(cleaned(spark, base_dir, f, as_of), KEY_FIELDS, {"feed": f})
                            for f in FEEDS]), "key-values")


def key_field_histograms(spark: SparkSession, base_dir: str, as_of=None, bins: int = 60) -> DataFrame:
    """Sixty-bin histograms of key fields per feed after removing values above p99."""
    keys = ["feed", "column_name"]
    kept = stats.trim_upper_quantile(_key_values(spark, base_dir, as_of), keys, 0.99)
    return stats.equal_width_histogram(kept, keys, bins)


def key_field_boxplot_stats(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Box-plot figures of key fields per feed after removing values above p99."""
    keys = ["feed", "column_name"]
    kept = stats.trim_upper_quantile(_key_values(spark, base_dir, as_of), keys, 0.99)
    return stats.boxplot_stats(kept, keys)


def _single(values: DataFrame, bins: int) -> DataFrame:
    return stats.equal_width_histogram(values, ["column_name"], bins).select("bin", "lower", "upper", "count")


def days_on_market_histogram(spark: SparkSession, base_dir: str, as_of=None, bins: int = 60) -> DataFrame:
    """Sixty-bin histogram of sold days on market after removing values above p98."""
    values = saved(stats.long_values(cleaned(spark, base_dir, SOLD, as_of), ["DaysOnMarket"]), "days-on-market")
    return _single(stats.trim_upper_quantile(values, ["column_name"], 0.98), bins)


def sale_to_list_histogram(spark: SparkSession, base_dir: str, as_of=None, bins: int = 80,
                           lo: float = 0.7, hi: float = 1.3) -> DataFrame:
    """Eighty-bin histogram of sold sale-to-list ratios within [0.7, 1.3]."""
    df = cleaned(spark, base_dir, SOLD, as_of)
    ratio = F.when((F.col("ClosePrice") > 0) & (F.col("ListPrice") > 0), F.col("ClosePrice") / F.col("ListPrice"))
    values = df.select(F.lit("sale_to_list").alias("column_name"), ratio.alias("value")) \
        .where(F.col("value").between(lo, hi))
    return _single(values, bins)


def price_change_histogram(spark: SparkSession, base_dir: str, as_of=None, bins: int = 80,
                           lo: float = -30.0, hi: float = 30.0) -> DataFrame:
    """Eighty-bin histogram of listing price-change percentages within [-30, 30]."""
    df = cleaned(spark, base_dir, LISTING, as_of)
    both = (F.col("ListPrice") > 0) & (F.col("OriginalListPrice") > 0)
    change = F.when(both, (F.col("ListPrice") - F.col("OriginalListPrice")) / F.col("OriginalListPrice") * 100)
    values = df.select(F.lit("price_change").alias("column_name"), change.alias("value")) \
        .where(F.col("value").between(lo, hi))
    return _single(values, bins)


def year_built_counts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Rows per construction year in [1900, 2026] for each feed."""
    frames = []
    for feed in FEEDS:
        df = cleaned(spark, base_dir, feed, as_of)
        year_type = df.schema["YearBuilt"].dataType
        df = df.select(repaired_double("YearBuilt", year_type).alias("YearBuilt"))
        frames.append(market.year_built_counts(df, feed))
    return union_all(frames).orderBy("feed", "YearBuilt")


def approx_county_price_quantiles(spark: SparkSession, base_dir: str, as_of=None,
                                  accuracy: int = 10000) -> DataFrame:
    """Sketch quartiles of sold close price per county (rank error within n / accuracy)."""
    df = cleaned(spark, base_dir, SOLD, as_of)
    values = df.select("CountyOrParish", F.col("ClosePrice").alias("value")) \
        .where(F.col("CountyOrParish").isNotNull() & F.col("value").isNotNull())
    out = stats.approx_quantiles(values, ["CountyOrParish"], (0.25, 0.5, 0.75),
                                 ("approx_p25", "approx_median", "approx_p75"), accuracy)
    return out.withColumnRenamed("count", "transactions").orderBy("CountyOrParish")


def approx_key_field_quantiles(spark: SparkSession, base_dir: str, as_of=None,
                               accuracy: int = 10000) -> DataFrame:
    """Sketch p25, p50, p75, p95 and p99 of key fields per feed (rank error within n / accuracy)."""
    return stats.approx_quantiles(_key_values(spark, base_dir, as_of), ["feed", "column_name"],
                                  (0.25, 0.5, 0.75, 0.95, 0.99), ("p25", "p50", "p75", "p95", "p99"),
                                  accuracy).orderBy("feed", "column_name")


# Reference SQL (DuckDB) for the jobs above, at the default as_of.
_PRICE_SQL = {"Sold": ("ClosePrice", "ClosePrice", CLEANED_SOLD_SQL),
              "Listing": ("ListPrice", "CASE WHEN ListPrice > 0 THEN ListPrice END", CLEANED_LISTINGS_SQL)}
PRICE_CENTER_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{col}' AS price_column, count({v}) AS \"values\", {round_sql(f'median({v})', 2)} AS median, "
    f"{round_sql(f'avg({v})', 2)} AS mean FROM ({src})" for feed, (col, v, src) in _PRICE_SQL.items())
_DOM = {"Sold": ("DaysOnMarket", CLEANED_SOLD_SQL),
        "Listing": ("CASE WHEN DaysOnMarket >= 0 THEN DaysOnMarket END", CLEANED_LISTINGS_SQL)}
DAYS_ON_MARKET_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, count({v}) AS \"values\", {round_sql(f'quantile_cont({v}, 0.5)', 1)} AS median, "
    f"{round_sql(f'avg({v})', 1)} AS mean, {round_sql(f'quantile_cont({v}, 0.75)', 1)} AS p75, "
    f"{round_sql(f'quantile_cont({v}, 0.95)', 1)} AS p95 FROM ({src})" for feed, (v, src) in _DOM.items())
SALE_TO_LIST_STATS_SQL = f"""WITH r AS (SELECT ClosePrice / ListPrice AS ratio FROM ({CLEANED_SOLD_SQL})
  WHERE ClosePrice > 0 AND ListPrice > 0)
SELECT count(*) AS pairs, {pct_sql('count_if(ratio > 1)', 'count(*)')} AS pct_above,
  {pct_sql('count_if(ratio < 1)', 'count(*)')} AS pct_below, {pct_sql('count_if(ratio = 1)', 'count(*)')} AS pct_at,
  {round_sql('median(ratio) * 100', 2)} AS median_ratio_pct FROM r"""
LISTING_PRICE_CHANGE_STATS_SQL = f"""WITH r AS (SELECT (ListPrice - OriginalListPrice) / OriginalListPrice * 100 AS c
  FROM ({CLEANED_LISTINGS_SQL}) WHERE ListPrice > 0 AND OriginalListPrice > 0)
SELECT count(*) AS pairs, {pct_sql('count_if(c < -0.5)', 'count(*)')} AS pct_reduced,
  {pct_sql('count_if(c > 0.5)', 'count(*)')} AS pct_increased,
  {pct_sql('count(*) - count_if(c < -0.5) - count_if(c > 0.5)', 'count(*)')} AS pct_unchanged,
  {round_sql('median(c)', 4)} AS median_change FROM r"""
_COUNTY_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, CountyOrParish, count({v}) AS transactions, median({v}) AS _median, "
    f"{round_sql(f'median({v})', 0)} AS median_price, {round_sql(f'avg({v})', 0)} AS mean_price FROM ({src}) "
    f"WHERE CountyOrParish IS NOT NULL GROUP BY CountyOrParish" for feed, (col, v, src) in _PRICE_SQL.items())
COUNTY_PRICE_STATS_SQL = (f"SELECT feed, CountyOrParish, transactions, median_price, mean_price FROM ({_COUNTY_SQL}) "
                          "ORDER BY feed, _median DESC NULLS LAST, CountyOrParish")
TOP_COUNTIES_SQL = f"""SELECT feed, rank::INTEGER AS rank, CountyOrParish, transactions, median_price, mean_price
FROM (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY _median DESC NULLS LAST, CountyOrParish) AS rank
      FROM ({_COUNTY_SQL})) WHERE rank <= 10 ORDER BY feed, rank"""
BOTTOM_COUNTIES_SQL = f"""WITH o AS (SELECT *, row_number() OVER (PARTITION BY feed
    ORDER BY _median DESC NULLS LAST, CountyOrParish) AS pos, count(*) OVER (PARTITION BY feed) AS n
  FROM ({_COUNTY_SQL}))
SELECT feed, (pos - greatest(n - 10, 0))::INTEGER AS rank, CountyOrParish, transactions, median_price, mean_price
FROM o WHERE pos > n - 10 ORDER BY feed, rank"""
_SOLD_ANSWER_VALUES = f"""SELECT
  {pct_sql("count_if(PropertyType = 'Residential')", 'count(*)')} AS a1,
  count(*) - count_if(PropertyType = 'Residential') AS a2,
  {round_sql('median(ClosePrice)', 2)} AS a3, {round_sql('avg(ClosePrice)', 2)} AS a4,
  {round_sql('quantile_cont(DaysOnMarket, 0.5)', 1)} AS a5, {round_sql('avg(DaysOnMarket)', 1)} AS a6,
  {round_sql('quantile_cont(DaysOnMarket, 0.75)', 1)} AS a7, {round_sql('quantile_cont(DaysOnMarket, 0.95)', 1)} AS a8,
  {pct_sql('count_if(ClosePrice > 0 AND ListPrice > 0 AND ClosePrice / ListPrice > 1)', 'count_if(ClosePrice > 0 AND ListPrice > 0)')} AS a9,
  {pct_sql('count_if(ClosePrice > 0 AND ListPrice > 0 AND ClosePrice / ListPrice < 1)', 'count_if(ClosePrice > 0 AND ListPrice > 0)')} AS a10,
  {pct_sql('count_if(ClosePrice > 0 AND ListPrice > 0 AND ClosePrice / ListPrice = 1)', 'count_if(ClosePrice > 0 AND ListPrice > 0)')} AS a11,
  {round_sql('median(CASE WHEN ClosePrice > 0 AND ListPrice > 0 THEN ClosePrice / ListPrice END) * 100', 2)} AS a12,
  count_if(CloseDate < ListingContractDate) AS a13
FROM ({CLEANED_SOLD_SQL})"""
SOLD_MARKET_ANSWERS_SQL = "SELECT metric, value::DOUBLE AS value FROM (VALUES " + ", ".join(
    f"('{label}', {i + 1})" for i, (label, _) in enumerate(SOLD_ANSWERS)) + \
    f") m(metric, i) JOIN (UNPIVOT ({_SOLD_ANSWER_VALUES}) ON COLUMNS(*) INTO NAME k VALUE value) u " \
    "ON u.k = 'a' || m.i"
_CHG = "(ListPrice - OriginalListPrice) / OriginalListPrice * 100"
_BOTH = "ListPrice > 0 AND OriginalListPrice > 0"
_LISTING_ANSWER_VALUES = f"""SELECT
  {pct_sql("count_if(PropertyType = 'Residential')", 'count(*)')} AS a1,
  count(*) - count_if(PropertyType = 'Residential') AS a2,
  {round_sql('median(CASE WHEN ListPrice > 0 THEN ListPrice END)', 2)} AS a3,
  {round_sql('avg(CASE WHEN ListPrice > 0 THEN ListPrice END)', 2)} AS a4,
  {round_sql('quantile_cont(CASE WHEN DaysOnMarket >= 0 THEN DaysOnMarket END, 0.5)', 1)} AS a5,
  {round_sql('avg(CASE WHEN DaysOnMarket >= 0 THEN DaysOnMarket END)', 1)} AS a6,
  {round_sql('quantile_cont(CASE WHEN DaysOnMarket >= 0 THEN DaysOnMarket END, 0.75)', 1)} AS a7,
  {round_sql('quantile_cont(CASE WHEN DaysOnMarket >= 0 THEN DaysOnMarket END, 0.95)', 1)} AS a8,
  {pct_sql(f'count_if({_BOTH} AND {_CHG} < -0.5)', f'count_if({_BOTH})')} AS a9,
  {pct_sql(f'count_if({_BOTH} AND {_CHG} > 0.5)', f'count_if({_BOTH})')} AS a10,
  {pct_sql(f'count_if({_BOTH} AND {_CHG} BETWEEN -0.5 AND 0.5)', f'count_if({_BOTH})')} AS a11,
  {round_sql(f'median(CASE WHEN {_BOTH} THEN {_CHG} END)', 4)} AS a12
FROM ({CLEANED_LISTINGS_SQL})"""
LISTINGS_MARKET_ANSWERS_SQL = "SELECT metric, value::DOUBLE AS value FROM (VALUES " + ", ".join(
    f"('{label}', {i + 1})" for i, (label, _) in enumerate(LISTING_ANSWERS)) + \
    f") m(metric, i) JOIN (UNPIVOT ({_LISTING_ANSWER_VALUES}) ON COLUMNS(*) INTO NAME k VALUE value) u " \
    "ON u.k = 'a' || m.i"


def _skew_sql(v: str) -> str:
    return (f"CASE WHEN count({v}) < 3 THEN NULL WHEN min({v}) = max({v}) THEN 0.0 "
            f"ELSE {round_sql(f'skewness({v})', 4)} END")


def _summary_sql(feed: str, cols, src: str) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
        parts.append(
            f"SELECT '{feed}' AS feed, '{c}' AS column_name, count({v}) AS count, {round_sql(f'avg({v})', 2)} AS mean, "
            f"{round_sql(f'quantile_cont({v}, 0.5)', 2)} AS median, {round_sql(f'stddev_samp({v})', 2)} AS std, "
            f"{round_sql(f'min({v})', 2)} AS min, {round_sql(f'quantile_cont({v}, 0.25)', 2)} AS p25, "
            f"{round_sql(f'quantile_cont({v}, 0.75)', 2)} AS p75, {round_sql(f'quantile_cont({v}, 0.95)', 2)} AS p95, "
            f"{round_sql(f'max({v})', 2)} AS max, {_skew_sql(v)} AS skewness FROM ({src})")
    return " UNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = (_summary_sql("Sold", SUMMARY_COLUMNS[SOLD], CLEANED_SOLD_SQL) + " UNION ALL " +
                       _summary_sql("Listing", SUMMARY_COLUMNS[LISTING], CLEANED_LISTINGS_SQL))


def _key_values_sql() -> str:
    parts = []
    for feed, src in (("Sold", CLEANED_SOLD_SQL), ("Listing", CLEANED_LISTINGS_SQL)):
        for c in KEY_FIELDS:
            v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
            parts.append(f"SELECT '{feed}' AS feed, '{c}' AS column_name, {v} AS value FROM ({src})")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE value IS NOT NULL"


def trimmed_sql(values_sql: str, keys: str, q: float) -> str:
    return (f"SELECT v.* FROM ({values_sql}) v JOIN (SELECT {keys}, quantile_cont(value, {q}) AS cut "
            f"FROM ({values_sql}) GROUP BY ALL) c USING ({keys}) WHERE v.value <= c.cut")


def histogram_sql(values_sql: str, keys: str, bins: int) -> str:
    """Equal-width bins with the edge corrections of NumPy's uniform-bin histogram."""
    edge = "(CASE WHEN {k} = {n} THEN hi ELSE {k}::DOUBLE * ((hi - lo) / {n}.0) + lo END)"
    e = lambda k: edge.format(k=k, n=bins)
    return f"""WITH v AS ({values_sql}),
r AS (SELECT {keys}, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
        CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM v GROUP BY ALL),
g0 AS (SELECT v.*, lo, hi, least(trunc((value - lo) / (hi - lo) * {bins}.0)::INTEGER, {bins - 1}) AS i
       FROM v JOIN r USING ({keys})),
g1 AS (SELECT * REPLACE (CASE WHEN value < {e('i')} THEN i - 1 ELSE i END AS i) FROM g0),
g2 AS (SELECT * REPLACE (CASE WHEN value >= {e('(i + 1)')} AND i <> {bins - 1} THEN i + 1 ELSE i END AS i) FROM g1),
c AS (SELECT {keys}, i + 1 AS bin, count(*) AS count FROM g2 GROUP BY ALL),
s AS (SELECT {keys}, lo, hi, unnest(range(1, {bins + 1})) AS bin FROM r)
SELECT {keys}, s.bin::INTEGER AS bin, {e('(s.bin - 1)')} AS lower, {e('s.bin')} AS upper, coalesce(c.count, 0) AS count
FROM s LEFT JOIN c USING ({keys}, bin) ORDER BY {keys}, bin"""


KEY_FIELD_HISTOGRAMS_SQL = histogram_sql(trimmed_sql(_key_values_sql(), "feed, column_name", 0.99),
                                         "feed, column_name", 60)
_DOM_VALUES = f"SELECT 'DaysOnMarket' AS column_name, DaysOnMarket AS value FROM ({CLEANED_SOLD_SQL}) WHERE DaysOnMarket IS NOT NULL"
DAYS_ON_MARKET_HISTOGRAM_SQL = ("SELECT bin, lower, upper, count FROM (" +
                                histogram_sql(trimmed_sql(_DOM_VALUES, "column_name", 0.98), "column_name", 60) + ")")
_STL_VALUES = (f"SELECT 'sale_to_list' AS column_name, ClosePrice / ListPrice AS value FROM ({CLEANED_SOLD_SQL}) "
               "WHERE ClosePrice > 0 AND ListPrice > 0 AND ClosePrice / ListPrice BETWEEN 0.7 AND 1.3")
SALE_TO_LIST_HISTOGRAM_SQL = "SELECT bin, lower, upper, count FROM (" + histogram_sql(_STL_VALUES, "column_name", 80) + ")"
_CHG_VALUES = (f"SELECT 'price_change' AS column_name, {_CHG} AS value FROM ({CLEANED_LISTINGS_SQL}) "
               f"WHERE {_BOTH} AND {_CHG} BETWEEN -30 AND 30")
PRICE_CHANGE_HISTOGRAM_SQL = "SELECT bin, lower, upper, count FROM (" + histogram_sql(_CHG_VALUES, "column_name", 80) + ")"
KEY_FIELD_BOXPLOT_STATS_SQL = f"""WITH v AS ({trimmed_sql(_key_values_sql(), "feed, column_name", 0.99)}),
q AS (SELECT feed, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT feed, column_name, q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (feed, column_name) GROUP BY ALL ORDER BY feed, column_name"""
YEAR_BUILT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, YearBuilt, count(*) AS count FROM ({src}) WHERE YearBuilt BETWEEN 1900 AND 2026 "
    "GROUP BY YearBuilt" for feed, src in (("Sold", CLEANED_SOLD_SQL), ("Listing", CLEANED_LISTINGS_SQL)))

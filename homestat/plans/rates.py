"""Mortgage-rate jobs: monthly series, enrichment of both feeds, coverage and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators import enrichment, stats
from homestat.operators.cleaning import enforce_numeric
from homestat.plans.common import (
    CLEAN_RATES_SQL,
    COMBINED_LISTINGS_SQL,
    COMBINED_SOLD_SQL,
    FEED_RATE_DATE,
    MONTHLY_RATES_SQL,
    text_num_sql,
    clean_rates,
    combined,
    enriched_sql,
    monthly_rates,
    written,
)
from homestat.plans.ingest import union_all
from homestat.sources.files import saved
from homestat.sources.tables import FEEDS, LISTING, SOLD


def weekly_rate_to_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-month mean 30-year rate (4 dp), gap months kept with a null rate."""
    return saved(monthly_rates(spark, base_dir), "monthly-rates").orderBy("year_month")


def rate_series_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid weekly observations: count, date range and rate range."""
    return enrichment.series_extent(clean_rates(spark, base_dir))


def latest_rate_months(spark: SparkSession, base_dir: str, k: int = 12) -> DataFrame:
    """The twelve most recent months of the monthly rate series."""
    return enrichment.latest_months(monthly_rates(spark, base_dir), k)


def enriched(spark: SparkSession, base_dir: str, feed: str, as_of=None) -> DataFrame:
    """A feed's combined rows with the rate of the month of its rate date."""
    return enrichment.enrich_monthly_rate(combined(spark, base_dir, feed, as_of), FEED_RATE_DATE[feed],
                                          monthly_rates(spark, base_dir))


def _write_enriched(spark: SparkSession, base_dir: str, feed: str, as_of) -> DataFrame:
    """The enriched table as written, beside a report of the rows that have a rate."""
    rates = monthly_rates(spark, base_dir)
    return written(combined(spark, base_dir, feed, as_of),
                   lambda rows: enrichment.enrich_monthly_rate(rows, FEED_RATE_DATE[feed], rates), f"{feed.lower()}-rates", ("rate_30yr_fixed",))


def sold_rate_enrichment(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every Residential sold row with the mortgage rate of its close month."""
    return _write_enriched(spark, base_dir, SOLD, as_of)


def listings_rate_enrichment(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every Residential listing row with the mortgage rate of its contract month."""
    return _write_enriched(spark, base_dir, LISTING, as_of)


def rate_join_coverage(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per feed, rows with and without a rate; passes when none lacks one."""
    return union_all([enrichment.join_coverage(enriched(spark, base_dir, f, as_of), f) for f in FEEDS])


def unmatched_rate_months(spark: SparkSession, base_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The most frequent months that found no rate, per feed."""
    return union_all([enrichment.unmatched_months(enriched(spark, base_dir, f, as_of), f, k) for f in FEEDS])


def price_rate_trend(enriched_sold: DataFrame) -> DataFrame:
    """Monthly sales, priced sales, median positive close price and that month's rate."""
    price = F.col("ClosePrice")
    positive = F.when(price > 0, price)
    rows = enriched_sold.where(F.col("year_month").isNotNull())
    found = stats.summarise(rows, ["year_month"], [F.count(F.lit(1)).alias("sales"), F.count(positive).alias("priced"),
                                                   F.max("rate_30yr_fixed").alias("rate_30yr_fixed")], {"_q": positive}, [0.5])
    return (found.select("year_month", "sales", "priced", F.col("_q")[0].alias("median_close_price"), "rate_30yr_fixed")
            .orderBy("year_month"))


def monthly_price_rate_trend(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Monthly sold volume and median close price beside the month's mortgage rate."""
    return price_rate_trend(enforce_numeric(enriched(spark, base_dir, SOLD, as_of), ("ClosePrice",)))


# Reference SQL (DuckDB) for the jobs above, at the default as_of.
WEEKLY_RATE_TO_MONTHLY_SQL = MONTHLY_RATES_SQL
RATE_SERIES_EXTENT_SQL = (f"SELECT count(*) AS observations, min(date) AS first_date, max(date) AS last_date, "
                          f"min(rate_30yr_fixed) AS min_rate, max(rate_30yr_fixed) AS max_rate FROM ({CLEAN_RATES_SQL})")
LATEST_RATE_MONTHS_SQL = (f"SELECT * FROM (SELECT * FROM ({MONTHLY_RATES_SQL}) ORDER BY year_month DESC LIMIT 12) "
                          "ORDER BY year_month")
_ENRICHED = {"Sold": enriched_sql(COMBINED_SOLD_SQL, "CloseDate"),
             "Listing": enriched_sql(COMBINED_LISTINGS_SQL, "ListingContractDate")}
SOLD_RATE_ENRICHMENT_SQL = f"SELECT source_file, ListingKey, CloseDate, year_month, rate_30yr_fixed FROM ({_ENRICHED['Sold']})"
LISTINGS_RATE_ENRICHMENT_SQL = ("SELECT source_file, ListingKey, ListingContractDate, year_month, rate_30yr_fixed "
                                f"FROM ({_ENRICHED['Listing']})")
RATE_JOIN_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, count(*) AS rows, count(rate_30yr_fixed) AS with_rate, "
    f"count_if(rate_30yr_fixed IS NULL) AS without_rate, count_if(rate_30yr_fixed IS NULL) = 0 AS passed FROM ({sql})"
    for feed, sql in _ENRICHED.items())
UNMATCHED_RATE_MONTHS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{feed}' AS feed, row_number() OVER (ORDER BY count(*) DESC, year_month NULLS LAST)::INTEGER
  AS rank, year_month, count(*) AS rows FROM ({sql}) WHERE rate_30yr_fixed IS NULL GROUP BY year_month) WHERE rank <= 10"""
    for feed, sql in _ENRICHED.items())
MONTHLY_PRICE_RATE_TREND_SQL = f"""WITH e AS (SELECT *, {text_num_sql('ClosePrice')} AS price FROM ({_ENRICHED['Sold']}))
SELECT year_month, count(*) AS sales, count_if(price > 0) AS priced,
  median(CASE WHEN price > 0 THEN price END) AS median_close_price, max(rate_30yr_fixed) AS rate_30yr_fixed
FROM e WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month"""

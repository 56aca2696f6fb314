"""Reports over individual sales: agents' market shares, and sold rows checked against listings.

A sale may be exported twice and reported again with a corrected price, so each counts once, as
last modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.operators.cleaning import clean
from homestat.plans.common import CLEANED_LISTINGS_SQL, CLEANED_SOLD_SQL, combined
from homestat.sources.monthly import as_date
from homestat.sources.tables import LISTING, SOLD
from homestat.streaming.state import latest_snapshots


def latest_cleaned(spark: SparkSession, base_dir: str, feed: str, columns: list[str], as_of=None) -> DataFrame:
    """Last-modified row of every listing key of a feed, cleaned; only ``columns`` travel through the merge."""
    rows = combined(spark, base_dir, feed, as_of).select("ListingKey", "ModificationTimestamp", "source_file", *columns)
    return clean(latest_snapshots(rows)).select("ListingKey", *columns)


def agent_market_share(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Closed sales, their volume, market share and rank of every listing agent per county and year.

    Sales without a positive price, a close date up to ``as_of``, a county or an agent do not count.
    Agents with equal volume share a rank.  Ranks come from volume bands: whole bands above are only
    counted, and agents are sorted within their own band, so no task sorts a whole county.
    """
    sales = latest_cleaned(spark, base_dir, SOLD, ["ListAgentKey", "CountyOrParish", "ClosePrice", "CloseDate"], as_of)
    market = ["CountyOrParish", "close_year"]
    agents = (sales.where((F.col("ClosePrice") > 0) & (F.to_date("CloseDate") <= F.lit(as_date(as_of)))
                          & F.col("CountyOrParish").isNotNull() & F.col("ListAgentKey").isNotNull())
              .groupBy("CountyOrParish", F.year("CloseDate").alias("close_year"), "ListAgentKey")
              .agg(F.count("*").alias("sales"), F.sum("ClosePrice").alias("volume"))
              .withColumn("band", F.floor(16 * F.log2("volume"))))
    bands = agents.groupBy(*market, "band").agg(F.count("*").alias("agents"), F.sum("volume").alias("band_volume"))
    whole = Window.partitionBy(*market)
    bands = bands.select(*market, "band", F.sum("band_volume").over(whole).alias("market_volume"),
                         (F.sum("agents").over(whole.orderBy(F.desc("band"))) - F.col("agents")).alias("above"))
    within = F.rank().over(Window.partitionBy(*market, "band").orderBy(F.desc("volume")))
    return (agents.withColumn("within", within).join(bands, [*market, "band"])
            .select(*market, "ListAgentKey", "sales", "volume",
                    (100 * F.col("volume") / F.col("market_volume")).alias("share_pct"),
                    (F.col("above") + F.col("within")).alias("rank")))


def sold_listing_reconciliation(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every sale and every closed listing, with whether the other feed knows it and agrees on price and date.

    ``result`` is ``both``, ``not_closed`` (the listing has another status), ``sold_only`` or
    ``listing_only``.  Differences are sold minus listing.  Both sides are merged per listing key,
    so the join reuses their partitioning.
    """
    sold = latest_cleaned(spark, base_dir, SOLD, ["ClosePrice", "CloseDate"], as_of).withColumn("side", F.lit(True))
    listings = latest_cleaned(spark, base_dir, LISTING, ["MlsStatus", "ClosePrice", "CloseDate"], as_of).withColumn(
        "side", F.lit(True))
    is_sold, is_listed = F.col("s.side").isNotNull(), F.col("l.side").isNotNull()
    closed = F.coalesce(F.col("l.MlsStatus") == "Closed", F.lit(False))
    result = (F.when(~is_sold, "listing_only").when(~is_listed, "sold_only")
              .when(closed, "both").otherwise("not_closed"))
    return (sold.alias("s").join(listings.alias("l"), "ListingKey", "full")
            .where(is_sold | closed)
            .select("ListingKey", result.alias("result"),
                    (F.col("s.ClosePrice") - F.col("l.ClosePrice")).alias("price_difference"),
                    F.date_diff("s.CloseDate", "l.CloseDate").cast("bigint").alias("close_days_difference")))


# Reference SQL (DuckDB) for the jobs above, at the default as_of.
_LATEST = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY ModificationTimestamp DESC,
  regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1) DESC) AS rn FROM ({rows})) WHERE rn = 1"""
LATEST_SOLD_SQL = _LATEST.format(rows=CLEANED_SOLD_SQL)
LATEST_LISTINGS_SQL = _LATEST.format(rows=CLEANED_LISTINGS_SQL)
AGENT_MARKET_SHARE_SQL = f"""WITH a AS (
  SELECT CountyOrParish, year(CloseDate)::INT AS close_year, ListAgentKey, count(*) AS sales, sum(ClosePrice) AS volume
  FROM ({LATEST_SOLD_SQL}) WHERE ClosePrice > 0 AND CloseDate::DATE <= DATE '2027-01-10'
    AND CountyOrParish IS NOT NULL AND ListAgentKey IS NOT NULL GROUP BY ALL)
SELECT *, 100 * volume / sum(volume) OVER (PARTITION BY CountyOrParish, close_year) AS share_pct,
  rank() OVER (PARTITION BY CountyOrParish, close_year ORDER BY volume DESC) AS rank FROM a"""
SOLD_LISTING_RECONCILIATION_SQL = f"""SELECT coalesce(s.ListingKey, l.ListingKey) AS ListingKey,
  CASE WHEN s.ListingKey IS NULL THEN 'listing_only' WHEN l.ListingKey IS NULL THEN 'sold_only'
       WHEN l.MlsStatus = 'Closed' THEN 'both' ELSE 'not_closed' END AS result,
  s.ClosePrice - l.ClosePrice AS price_difference,
  date_diff('day', l.CloseDate::DATE, s.CloseDate::DATE) AS close_days_difference
FROM ({LATEST_SOLD_SQL}) s FULL JOIN ({LATEST_LISTINGS_SQL}) l ON s.ListingKey = l.ListingKey
WHERE s.ListingKey IS NOT NULL OR l.MlsStatus = 'Closed'"""

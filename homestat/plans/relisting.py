"""Homes that were taken off the market and listed again under a new key, from the status-change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.functions.dates import days_between, month_key
from homestat.sources.tables import HISTORY_TABLE, read_table

OFF_MARKET = ("Withdrawn", "Expired")


def listing_relist_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """New and relisted homes per county and month, with the days off market and lowered prices.

    A listing starts with its first status change, which also gives its address, county, type and
    price; only Residential listings count.  It is a relisting if, when it starts, the listing that
    started last before it at the same address stands as withdrawn or expired.  Addresses are compared
    without regard to case and extra spaces; listings without one are never relistings.

    Days are whole numbers within the log's span, so the exact median keeps few values per group.
    """
    history = read_table(spark, base_dir, HISTORY_TABLE).withColumn("at", F.struct("StatusChangeTimestamp", "HistoryKey"))
    first = F.struct("at", "PropertyType", "CountyOrParish", "ListPrice",
                     F.lower(F.trim(F.regexp_replace("UnparsedAddress", " +", " "))).alias("address"))
    listings = (history.groupBy("ListingKey").agg(F.min_by(first, "at").alias("first")).select("ListingKey", "first.*")
                .where("PropertyType = 'Residential'"))
    # A listing without an address gets a place of its own; no trimmed address begins with a space.
    place = F.when(F.col("address") != "", F.col("address")).otherwise(F.concat(F.lit(" "), "ListingKey"))
    listings = listings.withColumn("predecessor", F.lag("ListingKey").over(Window.partitionBy(place).orderBy("at")))

    followed = listings.where("predecessor is not null").select("predecessor", F.col("ListingKey").alias("successor"),
                                                                 F.col("at").alias("start"))
    last = (history.join(followed, (F.col("ListingKey") == F.col("predecessor")) & (F.col("at") < F.col("start")))
            .groupBy("successor").agg(F.max_by(F.struct("MlsStatus", "StatusChangeTimestamp", "ListPrice"), "at").alias("last"))
            .where(F.col("last.MlsStatus").isin(*OFF_MARKET)))
    relisted = F.col("last").isNotNull()
    days = F.when(relisted, days_between("last.StatusChangeTimestamp", "at.StatusChangeTimestamp"))
    return (listings.join(last, F.col("ListingKey") == F.col("successor"), "left")
            .groupBy("CountyOrParish", month_key("at.StatusChangeTimestamp").alias("year_month"))
            .agg(F.count("*").alias("new_listings"), F.count_if(relisted).alias("relistings"),
                 F.percentile(days, 0.5).alias("median_days_off_market"),
                 F.count_if(F.col("ListPrice") < F.col("last.ListPrice")).alias("lower_price")))


# Reference SQL (DuckDB): every earlier listing of the same address is looked at one by one.
LISTING_RELIST_DETECTION_SQL = """WITH h AS (
  SELECT *, row_number() OVER (ORDER BY StatusChangeTimestamp, HistoryKey) AS pos,
    lower(trim(regexp_replace(UnparsedAddress, ' +', ' ', 'g'), ' ')) AS address FROM mls_status_history),
n AS (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY pos) AS rn FROM h),
l AS (SELECT * FROM n WHERE rn = 1 AND PropertyType = 'Residential'),
p AS (SELECT b.pos, max(a.pos) AS earlier FROM l a JOIN l b ON a.address = b.address AND a.address <> '' AND a.pos < b.pos
  GROUP BY b.pos),
e AS (SELECT p.pos, max(h.pos) AS last FROM p JOIN l ON l.pos = p.earlier JOIN h ON h.ListingKey = l.ListingKey
  AND h.pos < p.pos GROUP BY p.pos),
r AS (SELECT e.pos, h.StatusChangeTimestamp AS since, h.ListPrice AS price FROM e JOIN h ON h.pos = e.last
  WHERE h.MlsStatus IN ('Withdrawn', 'Expired'))
SELECT CountyOrParish, strftime(StatusChangeTimestamp, '%Y-%m') AS year_month, count(*) AS new_listings,
  count(since) AS relistings,
  median(floor(epoch(StatusChangeTimestamp - since) / 86400)) AS median_days_off_market,
  count(*) FILTER (WHERE ListPrice < price) AS lower_price
FROM l LEFT JOIN r ON l.pos = r.pos GROUP BY ALL"""

"""Listing market dynamics: inventory and months of supply, time to contract, price cuts
and how listings end.  Each listing's snapshots are reduced with one map-side-combined
aggregate per listing before any per-county grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.functions.dates import days_between, month_key
from homestat.functions.numeric import pct, round_half_even
from homestat.operators import stats
from homestat.plans.common import CLEANED_LISTINGS_SQL, CLEANED_SOLD_SQL, cleaned, pct_sql, round_sql
from homestat.sources.files import saved
from homestat.sources.monthly import INGEST_START, last_complete_month, month_of_file
from homestat.sources.tables import LISTING, SOLD


# Listing statuses that count as homes available to buy in a monthly snapshot.
AVAILABLE_STATUSES = ("Active", "Coming Soon")


def monthly_inventory(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Available listings per snapshot month and county beside that month's closed sales.

    ``active_listings`` counts distinct listings whose snapshot in the month's listing
    export is Active or Coming Soon; ``closed_sales`` counts distinct listings that closed in
    that month; ``months_of_supply`` is their ratio (null without sales).  Months lie within the
    ingest window; where no listing export was loaded, inventory and supply are unknown (null).
    Both sides are aggregated first and then combined with a union and a second aggregate, so
    no join of fact rows is needed.
    """
    listings = cleaned(spark, base_dir, LISTING, as_of)
    sold = cleaned(spark, base_dir, SOLD, as_of)
    county = F.col("CountyOrParish")
    active = (listings.where(county.isNotNull() & F.col("MlsStatus").isin(*AVAILABLE_STATUSES))
              .groupBy(month_of_file(F.col("source_file")).alias("year_month"), county)
              .agg(F.count_distinct("ListingKey").alias("active_listings"))
              .withColumn("closed_sales", F.lit(0).cast("bigint")))
    closed = (sold.where(county.isNotNull() & month_key("CloseDate").between(INGEST_START, last_complete_month(as_of)))
              .groupBy(month_key("CloseDate").alias("year_month"), county)
              .agg(F.count_distinct("ListingKey").alias("closed_sales"))
              .withColumn("active_listings", F.lit(0).cast("bigint")))
    both = active.unionByName(closed).groupBy("year_month", "CountyOrParish").agg(
        F.sum("active_listings").alias("active_listings"), F.sum("closed_sales").alias("closed_sales"))
    loaded = listings.select(month_of_file(F.col("source_file")).alias("year_month"), F.lit(True).alias("loaded")).distinct()
    both = (both.join(loaded, "year_month", "left")
            .withColumn("active_listings", F.when(F.col("loaded"), F.col("active_listings"))))
    supply = F.try_divide(F.col("active_listings").cast("double"), F.col("closed_sales").cast("double"))
    return (both.select("year_month", "CountyOrParish", "active_listings", "closed_sales",
                        round_half_even(supply, 2).alias("months_of_supply"))
            .orderBy("year_month", "CountyOrParish"))


MONTHLY_INVENTORY_SQL = f"""WITH a AS (
  SELECT substr(regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1), 1, 4) || '-' ||
         substr(regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1), 5, 2) AS year_month,
         CountyOrParish, count(DISTINCT ListingKey) AS active_listings, 0 AS closed_sales
  FROM ({CLEANED_LISTINGS_SQL}) WHERE CountyOrParish IS NOT NULL AND MlsStatus IN ('Active', 'Coming Soon')
  GROUP BY ALL),
c AS (SELECT strftime(CloseDate, '%Y-%m') AS year_month, CountyOrParish, 0 AS active_listings,
    count(DISTINCT ListingKey) AS closed_sales
  FROM ({CLEANED_SOLD_SQL}) WHERE CountyOrParish IS NOT NULL
    AND strftime(CloseDate, '%Y-%m') BETWEEN '2024-01' AND '2026-12' GROUP BY ALL),
loaded AS (SELECT DISTINCT substr(regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1), 1, 4) || '-' ||
  substr(regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1), 5, 2) AS year_month FROM ({CLEANED_LISTINGS_SQL})),
u AS (SELECT year_month, CountyOrParish,
    CASE WHEN year_month IN (SELECT year_month FROM loaded) THEN sum(active_listings) END AS active_listings,
    sum(closed_sales) AS closed_sales
  FROM (SELECT * FROM a UNION ALL BY NAME SELECT * FROM c) GROUP BY year_month, CountyOrParish)
SELECT year_month, CountyOrParish, active_listings, closed_sales,
  {round_sql('active_listings::DOUBLE / NULLIF(closed_sales, 0)::DOUBLE', 2)} AS months_of_supply
FROM u ORDER BY year_month, CountyOrParish"""


def listing_days_to_contract(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """How long listings take to go under contract, per county and listing month.

    Each listing counts once, from its earliest snapshot (by export month, then
    modification time) carrying both a listing and a purchase contract date; whole days
    between them, rounded down, and only non-negative spans (negative ones are timeline
    errors flagged elsewhere).  Per non-null county and listing month: listings, exact
    median and mean days, and the share under contract within 30 days.  The per-listing
    pick is a ``min_by`` aggregate, combined map-side for listings with many snapshots.
    """
    snaps = cleaned(spark, base_dir, LISTING, as_of).where(
        F.col("ListingKey").isNotNull() & F.col("ListingContractDate").isNotNull()
        & F.col("PurchaseContractDate").isNotNull())
    row = F.struct("CountyOrParish", "ListingContractDate", "PurchaseContractDate")
    order = F.struct(month_of_file(F.col("source_file")).alias("m"), F.col("ModificationTimestamp").alias("t"))
    first = snaps.groupBy("ListingKey").agg(F.min_by(row, order).alias("s")).select("s.*")
    spans = (first.where(F.col("CountyOrParish").isNotNull())
             .select("CountyOrParish", month_key("ListingContractDate").alias("year_month"),
                     days_between("ListingContractDate", "PurchaseContractDate").alias("value"))
             .where(F.col("value") >= 0))
    keys = ["CountyOrParish", "year_month"]
    found = stats.summarise(saved(spans, "contract-spans"), keys,
                            [F.count(F.lit(1)).alias("listings"), F.avg("value").alias("_mean"),
                             F.count_if(F.col("value") <= 30).alias("_fast")], {"_q": F.col("value")}, [0.5])
    return (found.select(*keys, "listings", F.col("_q")[0].alias("median_days"),
                         round_half_even(F.col("_mean"), 1).alias("mean_days"),
                         pct(F.col("_fast"), F.col("listings")).alias("within_30_days_pct"))
            .orderBy(*keys))


LISTING_DAYS_TO_CONTRACT_SQL = f"""WITH s AS (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY
    regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1), ModificationTimestamp) AS rn
  FROM ({CLEANED_LISTINGS_SQL}) WHERE ListingKey IS NOT NULL AND ListingContractDate IS NOT NULL
    AND PurchaseContractDate IS NOT NULL),
d AS (SELECT CountyOrParish, strftime(ListingContractDate, '%Y-%m') AS year_month,
    floor(date_diff('second', ListingContractDate, PurchaseContractDate) / 86400.0)::BIGINT AS days
  FROM s WHERE rn = 1 AND CountyOrParish IS NOT NULL)
SELECT CountyOrParish, year_month, count(*) AS listings, quantile_cont(days::DOUBLE, 0.5) AS median_days,
  {round_sql('avg(days)', 1)} AS mean_days, {pct_sql('count_if(days <= 30)', 'count(*)')} AS within_30_days_pct
FROM d WHERE days >= 0 GROUP BY ALL ORDER BY CountyOrParish, year_month"""


def listing_price_cuts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Depth and timing of each listing's first asking-price cut, per county and cut month.

    A cut is a snapshot whose asking price is below the original list price (both > 0).
    Per non-null listing, one aggregate finds its first export month and its earliest
    cut snapshot (by export month, then modification time) with ``min_by``; rows that are
    not cuts carry no ordering and are skipped.  Per non-null county and cut month:
    listings cut, exact median and mean cut depth (% of the original price) and mean
    months from the listing's first export to the cut.
    """
    snaps = cleaned(spark, base_dir, LISTING, as_of).where(F.col("ListingKey").isNotNull())
    month = month_of_file(F.col("source_file"))
    price, original = F.col("ListPrice"), F.col("OriginalListPrice")
    is_cut = (price > 0) & (original > 0) & (price < original)
    depth = (original - price) / original * 100
    cut = F.struct(F.col("CountyOrParish").alias("county"), depth.alias("depth"), month.alias("month"))
    order = F.when(is_cut, F.struct(month.alias("m"), F.col("ModificationTimestamp").alias("t")))
    per_listing = (snaps.groupBy("ListingKey")
                   .agg(F.min(month).alias("first_month"), F.min_by(cut, order).alias("c"))
                   .where(F.col("c").isNotNull() & F.col("c.county").isNotNull()))
    first_day = F.to_date(F.concat(F.col("first_month"), F.lit("-01")))
    cut_day = F.to_date(F.concat(F.col("c.month"), F.lit("-01")))
    spans = per_listing.select(F.col("c.county").alias("CountyOrParish"), F.col("c.month").alias("year_month"),
                               F.col("c.depth").alias("value"),
                               F.months_between(cut_day, first_day).cast("int").alias("months"))
    keys = ["CountyOrParish", "year_month"]
    found = stats.summarise(saved(spans, "price-cuts"), keys,
                            [F.count(F.lit(1)).alias("listings_cut"), F.avg("value").alias("_mean"),
                             F.avg("months").alias("_months")], {"_q": F.col("value")}, [0.5])
    return (found.select(*keys, "listings_cut", round_half_even(F.col("_q")[0], 4).alias("median_cut_pct"),
                         round_half_even(F.col("_mean"), 2).alias("mean_cut_pct"),
                         round_half_even(F.col("_months"), 1).alias("mean_months_to_cut"))
            .orderBy(*keys))


LISTING_PRICE_CUTS_SQL = f"""WITH s AS (SELECT *,
    substr(regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1), 1, 4) || '-' ||
    substr(regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1), 5, 2) AS month
  FROM ({CLEANED_LISTINGS_SQL}) WHERE ListingKey IS NOT NULL),
f AS (SELECT ListingKey, min(month) AS first_month FROM s GROUP BY ALL),
c AS (SELECT ListingKey, CountyOrParish, month, (OriginalListPrice - ListPrice) / OriginalListPrice * 100 AS depth,
        row_number() OVER (PARTITION BY ListingKey ORDER BY month, ModificationTimestamp) AS rn
      FROM s WHERE ListPrice > 0 AND OriginalListPrice > 0 AND ListPrice < OriginalListPrice),
j AS (SELECT c.CountyOrParish, c.month AS year_month, c.depth,
        date_diff('month', (f.first_month || '-01')::DATE, (c.month || '-01')::DATE) AS months
      FROM c JOIN f USING (ListingKey) WHERE c.rn = 1 AND c.CountyOrParish IS NOT NULL)
SELECT CountyOrParish, year_month, count(*) AS listings_cut, {round_sql('quantile_cont(depth, 0.5)', 4)} AS median_cut_pct,
  {round_sql('avg(depth)', 2)} AS mean_cut_pct, {round_sql('avg(months)', 1)} AS mean_months_to_cut
FROM j GROUP BY ALL ORDER BY CountyOrParish, year_month"""


# Final statuses of a listing that ended without a sale.
OFF_MARKET_STATUSES = ("Withdrawn", "Expired", "Canceled")


def listing_outcomes(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """How listings end, per county and the month a listing first appeared in an export.

    Each listing's latest snapshot (by export month, then modification time) gives its
    outcome: closed, off market (withdrawn, expired or canceled) or still open (any other
    status, null included).  One ``max_by`` aggregate per listing (combined map-side),
    then one per county and month; ``sell_through_pct`` is closed listings over all.
    """
    snaps = cleaned(spark, base_dir, LISTING, as_of).where(F.col("ListingKey").isNotNull())
    month = month_of_file(F.col("source_file"))
    latest = F.struct(month.alias("m"), F.col("ModificationTimestamp").alias("t"))
    per_listing = snaps.groupBy("ListingKey").agg(
        F.min(month).alias("year_month"),
        F.max_by(F.struct("CountyOrParish", "MlsStatus"), latest).alias("last"))
    status = F.col("last.MlsStatus")
    outcome = (per_listing.where(F.col("last.CountyOrParish").isNotNull())
               .groupBy(F.col("last.CountyOrParish").alias("CountyOrParish"), "year_month")
               .agg(F.count(F.lit(1)).alias("listings"), F.count_if(status == "Closed").alias("closed"),
                    F.count_if(status.isin(*OFF_MARKET_STATUSES)).alias("off_market")))
    return (outcome.select("CountyOrParish", "year_month", "listings", "closed", "off_market",
                           (F.col("listings") - F.col("closed") - F.col("off_market")).alias("still_open"),
                           pct(F.col("closed"), F.col("listings")).alias("sell_through_pct"))
            .orderBy("CountyOrParish", "year_month"))


LISTING_OUTCOMES_SQL = f"""WITH s AS (SELECT *,
    substr(regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1), 1, 4) || '-' ||
    substr(regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1), 5, 2) AS month
  FROM ({CLEANED_LISTINGS_SQL}) WHERE ListingKey IS NOT NULL),
k AS (SELECT ListingKey, min(month) AS year_month FROM s GROUP BY ALL),
l AS (SELECT ListingKey, CountyOrParish, MlsStatus FROM (SELECT *, row_number() OVER (PARTITION BY ListingKey
        ORDER BY month DESC, ModificationTimestamp DESC) AS rn FROM s) WHERE rn = 1),
j AS (SELECT l.CountyOrParish, k.year_month, l.MlsStatus FROM l JOIN k USING (ListingKey)
      WHERE l.CountyOrParish IS NOT NULL)
SELECT CountyOrParish, year_month, count(*) AS listings, count(*) FILTER (WHERE MlsStatus = 'Closed') AS closed,
  count(*) FILTER (WHERE MlsStatus IN ('Withdrawn', 'Expired', 'Canceled')) AS off_market,
  count(*) - count(*) FILTER (WHERE MlsStatus = 'Closed') - count(*) FILTER (WHERE MlsStatus IN ('Withdrawn', 'Expired', 'Canceled')) AS still_open,
  {pct_sql("count(*) FILTER (WHERE MlsStatus = 'Closed')", 'count(*)')} AS sell_through_pct
FROM j GROUP BY ALL ORDER BY CountyOrParish, year_month"""

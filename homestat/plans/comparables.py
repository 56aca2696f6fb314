"""What active listings are worth, going by recent nearby sales of similar size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators.cleaning import COORDINATE_COLUMNS, COORDINATE_FLAGS, geo_flags
from homestat.plans.common import FLAGGED_LISTINGS_SQL, FLAGGED_SOLD_SQL
from homestat.plans.sales import latest_cleaned
from homestat.sources.files import saved
from homestat.sources.monthly import as_date
from homestat.sources.tables import LISTING, SOLD

EARTH_RADIUS_KM = 6371.0
# Sales of one cell and size class that a listing meets in one task.
SHARE = 10_000


def located(rows: DataFrame) -> DataFrame:
    """Rows with a living area and sound coordinates."""
    return geo_flags(rows).where((F.col("LivingArea") > 0) & ~sum((F.col(f).cast("int") for f in COORDINATE_FLAGS), F.lit(0)).cast("boolean"))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the points of two aliased tables."""
    (lat1, lon1), (lat2, lon2) = ([F.radians(f"{side}.{c}") for c in COORDINATE_COLUMNS] for side in (a, b))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def comparable_pairs(subjects: DataFrame, sales: DataFrame, km: float = 15.0, share_of_area: float = 0.2,
                     most_north: float = 42.0, share: int = SHARE) -> DataFrame:
    """Each subject's key with the price per square foot of every comparable sale.

    Sales lie in cells of latitude, longitude and the logarithm of the living area, as wide as a comparable may be away,
    so a subject meets only its own and the neighbouring cells.  Cells of more than ``share`` sales are split, and
    subjects meet every part.  Subjects are dealt out by cell, as they are too many to be sent to every task once
    they stand in all cells around them.  ``most_north`` is the highest latitude (or lowest, if south), where degrees of longitude are shortest.
    """
    degrees = 1.001 * math.degrees(km / EARTH_RADIUS_KM)
    widths = (degrees, degrees / math.cos(math.radians(most_north + degrees)), -math.log(1 - share_of_area))
    places = (F.col("Latitude"), F.col("Longitude"), F.log("LivingArea"))
    cell = [F.floor(place / width).alias(f"c{i}") for i, (place, width) in enumerate(zip(places, widths))]
    around = [F.explode(F.sequence(c - 1, c + 1)).alias(f"c{i}") for i, c in enumerate(cell)]
    keys = ["c0", "c1", "c2"]
    placed = saved(sales.select("*", *cell), "recent-sales")
    parts = placed.groupBy(*keys).agg(F.ceil(F.count("*") / share).alias("parts"))
    placed = placed.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("ListingKey"), F.col("parts")))
    for step in around:
        subjects = subjects.select("*", step)
    meeting = subjects.join(parts.hint("merge"), keys).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    near = ((F.col("l.ListingKey") != F.col("s.ListingKey")) & (distance_km("l", "s") <= km)
            & (F.abs(F.col("l.LivingArea") - F.col("s.LivingArea")) / share_of_area <= F.col("l.LivingArea")))
    met = [F.col(f"l.{k}") == F.col(f"s.{k}") for k in (*keys, "part")]
    return (meeting.alias("l").join(placed.alias("s").hint("merge"), met).where(near)
            .select("l.ListingKey", (F.col("s.ClosePrice") / F.col("s.LivingArea")).alias("price_per_sqft")))


def comparable_sales(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Number of comparable sales, their median price per square foot and the resulting value of every active listing.

    Comparable are sales of the past 365 days within 15 km whose living area differs by a fifth of the listing's at most.
    Listings without comparables, a living area or sound coordinates stay, without a value.
    """
    size = ["LivingArea", *COORDINATE_COLUMNS]
    active = saved(latest_cleaned(spark, base_dir, LISTING, ["MlsStatus", *size], as_of).where("MlsStatus = 'Active'"), "active-listings")
    age = F.date_diff(F.lit(as_date(as_of)), F.to_date("CloseDate"))
    sales = located(latest_cleaned(spark, base_dir, SOLD, ["ClosePrice", "CloseDate", *size], as_of)).where((F.col("ClosePrice") > 0) & age.between(0, 365))
    found = (comparable_pairs(located(active).select("ListingKey", *size), sales.select("ListingKey", "ClosePrice", *size))
             .groupBy("ListingKey").agg(F.count("*").alias("comparables"), F.median("price_per_sqft").alias("median_price_per_sqft")))
    return active.join(found, "ListingKey", "left").select(
        "ListingKey", F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"), "median_price_per_sqft",
        (F.col("median_price_per_sqft") * F.col("LivingArea")).alias("estimated_price"))


# Reference SQL (DuckDB) at the default as_of: every active listing against every sale.
_LATEST = """SELECT *, LivingArea > 0 AND NOT (missing_coords_flag OR zero_coords_flag OR invalid_longitude_flag OR out_of_state_flag) AS located
FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY ModificationTimestamp DESC, right(source_file, 10) DESC) = 1"""
COMPARABLE_SALES_SQL = f"""WITH l AS (SELECT * FROM ({_LATEST.format(rows=FLAGGED_LISTINGS_SQL)}) WHERE MlsStatus = 'Active'),
s AS (SELECT * FROM ({_LATEST.format(rows=FLAGGED_SOLD_SQL)}) WHERE located AND ClosePrice > 0
  AND date_diff('day', CloseDate::DATE, DATE '2027-01-10') BETWEEN 0 AND 365),
p AS (SELECT l.ListingKey, count(*) AS comparables, median(s.ClosePrice / s.LivingArea) AS median_price_per_sqft FROM l JOIN s
  ON l.located AND l.ListingKey <> s.ListingKey AND 5 * abs(l.LivingArea - s.LivingArea) <= l.LivingArea
  AND 2 * 6371 * asin(least(1, sqrt(sin(radians(s.Latitude - l.Latitude) / 2) ** 2 + cos(radians(l.Latitude)) * cos(radians(s.Latitude))
    * sin(radians(s.Longitude - l.Longitude) / 2) ** 2))) <= 15 GROUP BY ALL)
SELECT l.ListingKey, coalesce(comparables, 0) AS comparables, median_price_per_sqft, median_price_per_sqft * LivingArea AS estimated_price
FROM l LEFT JOIN p ON l.ListingKey = p.ListingKey"""

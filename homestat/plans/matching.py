"""Sales matched to closed listings of the same home, for feeds that share no key."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.plans.sales import latest_cleaned
from homestat.sources.files import saved
from homestat.sources.tables import LISTING, SOLD

COLUMNS = ["UnparsedAddress", "PostalCode", "Latitude", "Longitude", "LivingArea", "YearBuilt", "BedroomsTotal",
           "OriginalListPrice", "ListingContractDate", "CloseDate", "ClosePrice"]
# What it says for or against a match that a trait agrees or differs; a missing value says nothing.
WEIGHTS = {"street": (7, -4), "point": (7, -4), "LivingArea": (5, -4), "YearBuilt": (3, -2), "BedroomsTotal": (1, -2), "PostalCode": (2, -2),
           "OriginalListPrice": (5, -2), "ListingContractDate": (4, -3), "CloseDate": (4, -5), "ClosePrice": (6, -2)}
# Pairs worth a look agree in all traits of one of these sets: a place with a date or a price, or three of size, dates
# and prices.  Few homes share all of a set, even in the largest building or town.
DATES, PRICES = ("CloseDate", "ListingContractDate"), ("ClosePrice", "OriginalListPrice")
MEETING_TRAITS = (*product(("street", "point"), DATES + PRICES), *product(("LivingArea",), DATES, PRICES),
                  *((*DATES, price) for price in PRICES), *((date, *PRICES) for date in DATES))


def home_traits(rows: DataFrame) -> DataFrame:
    """A number per ``home``, its ``ListingKey``, the ``traits`` to compare and a hash per set of traits on which rows meet.

    An address counts without its unit, town, case and extra spaces.  Zeros in prices, sizes and coordinates are missing values.
    """
    street = F.lower(F.trim(F.regexp_replace(F.regexp_extract("UnparsedAddress", r"^[^,#]*", 0), r"\s+", " ")))
    filled = lambda c: F.when(F.col(c) != 0, F.col(c))
    point = F.when((F.col("Latitude") != 0) & (F.col("Longitude") != 0),
                   F.concat_ws(" ", F.format_number("Latitude", 4), F.format_number(F.abs("Longitude"), 4)))
    made = {"street": F.when(street.rlike(r"^\d+ \S"), street), "point": point, "PostalCode": F.substring(F.trim("PostalCode"), 1, 5),
            **{c: F.to_date(c) for c in ("ListingContractDate", "CloseDate")}}
    traits = saved(rows.select("ListingKey", F.struct(*((made[t] if t in made else filled(t)).alias(t) for t in WEIGHTS)).alias("traits"))
                   .withColumn("home", F.monotonically_increasing_id()), "home-traits")
    meet = [F.when(reduce(Column.__and__, (F.col(f"traits.{t}").isNotNull() for t in names)),
                   F.xxhash64(F.lit(i), *(f"traits.{t}" for t in names))) for i, names in enumerate(MEETING_TRAITS)]
    return traits.withColumn("meet", F.array(*meet))


def likeness(a: str, b: str) -> Column:
    """Sum of the weights of all traits that two columns of traits both have."""
    return sum((F.coalesce(F.when(F.col(f"{a}.{t}") == F.col(f"{b}.{t}"), agree).when(F.col(f"{a}.{t}") != F.col(f"{b}.{t}"), differ), F.lit(0))
                for t, (agree, differ) in WEIGHTS.items()), F.lit(0))


def matched_homes(sales: DataFrame, listings: DataFrame, least: int = 12) -> DataFrame:
    """Columns ``sold_key`` and ``listing_key``: pairs that are each other's only best match, with a likeness of ``least`` or more.

    Keys tell rows of one table apart and are never compared.  Rows meet as bare numbers, once for every set of traits;
    their traits are moved only to the pairs found, each of which is judged once.
    """
    sales, listings = home_traits(sales), home_traits(listings)
    at = lambda side, name: side.select(F.col("home").alias(name), F.explode("meet").alias("hash")).where("hash is not null")
    # Many times as many rows as the tables have: never sent whole to every task.
    met = at(sales, "sale").join(at(listings, "listing").hint("merge"), "hash").select("sale", "listing").repartition("sale").distinct()
    traits = lambda side, name, key: side.select(F.col("home").alias(name), F.col("ListingKey").alias(key), F.col("traits").alias(f"{name}_traits"))
    pairs = (met.join(traits(sales, "sale", "sold_key"), "sale").join(traits(listings, "listing", "listing_key"), "listing")
             .select("sold_key", "listing_key", likeness("sale_traits", "listing_traits").alias("likeness"))
             .where(F.col("likeness") >= least))
    # The number of pairs as good or better, ties included, is 1 for an only best match.
    for key in ("sold_key", "listing_key"):
        pairs = pairs.withColumn(f"of_{key}", F.count("*").over(Window.partitionBy(key).orderBy(F.desc("likeness"))))
    return pairs.where("of_sold_key = 1 and of_listing_key = 1").select("sold_key", "listing_key")


def keyless_sale_matching(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Each sale with the closed listing of the same home, found by what both feeds tell about the home and its closing."""
    sales = latest_cleaned(spark, base_dir, SOLD, COLUMNS, as_of)
    listings = latest_cleaned(spark, base_dir, LISTING, ["MlsStatus", *COLUMNS], as_of).where("MlsStatus = 'Closed'")
    return matched_homes(sales, listings)

"""Shared stages of the sold and listings chains, each a lazy DataFrame over the landed tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homestat.operators.cleaning import clean, drop_repeated_headers, quality_flags, residential
from homestat.operators.enrichment import clean_rate_series, resample_monthly
from homestat.operators.features import engineer_features
from homestat.operators.spatial import (
    DEFAULT_CELL_DEGREES,
    assign_district,
    polygon_index,
    sized_index,
    unified_districts,
)
from homestat.session import new_run_dir
from homestat.sources.files import write_csv, write_table
from homestat.sources.monthly import eligible_files, monthly_rows
from homestat.sources.tables import (
    DISTRICT_TABLE,
    FEED_TABLES,
    LISTING,
    MANIFEST_TABLE,
    RATE_TABLE,
    SOLD,
    read_table,
)

log = logging.getLogger(__name__)

# Price column each feed's price reports use: what a home sold for, or what is asked.
FEED_PRICE = {SOLD: ("ClosePrice", False), LISTING: ("ListPrice", True)}
# Date that decides each feed's mortgage-rate month.
FEED_RATE_DATE = {SOLD: "CloseDate", LISTING: "ListingContractDate"}


class ConservationError(RuntimeError):
    """A stage that must keep every row changed the row count."""


def observed(df: DataFrame, filled: tuple[str, ...] = ()) -> tuple[DataFrame, Observation]:
    """``df``, and an observation that holds its number of ``rows`` and of values in each ``filled`` column, once written."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(c) for c in filled if c in df.columns)), seen


def written(rows: DataFrame, step: Callable[[DataFrame], DataFrame], job: str, filled: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``step`` to ``rows``, write the resulting table and return it as written.

    The step must keep every row; rows are counted before and after it in the pass that writes.  With
    ``filled`` columns, a CSV report ``filled_values`` beside the table gives the number of their values before
    and after the step (before is empty for a new column).
    """
    spark = rows.sparkSession
    rows, before = observed(rows, filled)
    result, after = observed(step(rows), filled)
    folder = new_run_dir(spark, job)
    write_table(result, f"{folder}/{job}")
    was, now = before.get, after.get
    if was["rows"] != now["rows"]:
        raise ConservationError(f"{job}: {was['rows']} rows became {now['rows']}")
    log.info("%s: wrote %d rows", job, now["rows"])
    if filled:
        report = [(c, now["rows"], was.get(c), now[c]) for c in filled if c in now]
        write_csv(spark.createDataFrame(report, "column string, rows long, before long, after long").coalesce(1), f"{folder}/filled_values")
    return spark.read.schema(result.schema).parquet(f"{folder}/{job}")


def landed_rows(spark: SparkSession, base_dir: str, feed: str, as_of=None) -> int:
    """Lines in all eligible export files of a feed, counted by file name."""
    files = eligible_files(read_table(spark, base_dir, MANIFEST_TABLE), feed, as_of).select("file_name").collect()
    table = read_table(spark, base_dir, FEED_TABLES[feed])
    return table.where(F.col("source_file").isin([f["file_name"] for f in files])).count()


def combined(spark: SparkSession, base_dir: str, feed: str, as_of=None) -> DataFrame:
    """The combined Residential table of a feed: eligible monthly rows, Residential only,
    repeated-header columns dropped from listings."""
    rows = residential(monthly_rows(spark, base_dir, feed, as_of))
    return drop_repeated_headers(rows) if feed == LISTING else rows


def cleaned(spark: SparkSession, base_dir: str, feed: str, as_of=None) -> DataFrame:
    return clean(combined(spark, base_dir, feed, as_of))


def flagged(spark: SparkSession, base_dir: str, feed: str, as_of=None) -> DataFrame:
    return quality_flags(cleaned(spark, base_dir, feed, as_of))


def engineered(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Flagged sold rows with engineered features (no district)."""
    return engineer_features(flagged(spark, base_dir, SOLD, as_of))


def district_index(spark: SparkSession, base_dir: str, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Size-checked grid index of the Unified district layer."""
    districts = unified_districts(read_table(spark, base_dir, DISTRICT_TABLE))
    return sized_index(polygon_index(districts, cell))


def engineered_with_district(spark: SparkSession, base_dir: str, as_of=None,
                             cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    return assign_district(engineered(spark, base_dir, as_of), district_index(spark, base_dir, cell), cell=cell)


def clean_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_rate_series(read_table(spark, base_dir, RATE_TABLE))


def monthly_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return resample_monthly(clean_rates(spark, base_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the shared stages, over views named like the landed tables
# and the default as_of (ingest window 2024-01 .. 2026-12).  Tests compare the Spark jobs
# with queries built from these fragments.

def date_sql(c: str) -> str:
    return (f"coalesce(try_strptime(trim({c}), '%m/%d/%Y'), try_strptime(trim({c}), '%Y-%m-%d'), "
            f"try_strptime(trim({c}), '%Y-%m-%dT%H:%M:%S'))")


def text_num_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CASE WHEN isnan(TRY_CAST(trim({c}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim({c}) AS DOUBLE) END END")


def double_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def pct_sql(part: str, whole: str, digits: int = 2) -> str:
    """``100 * part / whole`` rounded half-to-even on the scaled double."""
    scale = float(10 ** digits)
    return (f"(round_even((({part})::DOUBLE * 100.0::DOUBLE / NULLIF(({whole})::DOUBLE, 0)) * {scale}::DOUBLE, 0)"
            f" / {scale}::DOUBLE)")


def round_sql(x: str, digits: int) -> str:
    scale = float(10 ** digits)
    return f"(round_even(({x})::DOUBLE * {scale}::DOUBLE, 0) / {scale}::DOUBLE)"


_ELIGIBLE_SQL = ("SELECT file_name FROM feed_files WHERE feed = '{feed}' "
                 "AND year_month BETWEEN '2024-01' AND '2026-12'")
COMBINED_SOLD_SQL = (f"SELECT * FROM mls_sold WHERE source_file IN ({_ELIGIBLE_SQL.format(feed='Sold')}) "
                     "AND PropertyType = 'Residential'")
COMBINED_LISTINGS_SQL = (f"SELECT * EXCLUDE (ListPrice_1) FROM mls_listings "
                         f"WHERE source_file IN ({_ELIGIBLE_SQL.format(feed='Listing')}) "
                         "AND PropertyType = 'Residential'")

_DATE_REPLACE = ", ".join(f"{date_sql(c)} AS {c}" for c in
                          ("ListingContractDate", "PurchaseContractDate", "CloseDate", "ContractStatusChangeDate"))
_SOLD_NUM = ", ".join([f"{text_num_sql(c)} AS {c}" for c in ("ClosePrice", "LivingArea")]
                      + [f"{double_sql(c)} AS {c}" for c in ("ListPrice", "OriginalListPrice", "DaysOnMarket",
                                                              "BedroomsTotal", "BathroomsTotalInteger",
                                                              "Latitude", "Longitude")])
_LISTING_NUM = ", ".join(f"{double_sql(c)} AS {c}" for c in
                         ("ClosePrice", "LivingArea", "ListPrice", "OriginalListPrice", "DaysOnMarket",
                          "BedroomsTotal", "BathroomsTotalInteger", "Latitude", "Longitude"))
_INVALID_FLAGS = ("coalesce(ClosePrice <= 0, false) AS invalid_close_price_flag, "
                  "coalesce(LivingArea <= 0, false) AS invalid_living_area_flag, "
                  "coalesce(DaysOnMarket < 0, false) AS invalid_dom_flag, "
                  "coalesce(BedroomsTotal < 0, false) AS invalid_beds_flag, "
                  "coalesce(BathroomsTotalInteger < 0, false) AS invalid_baths_flag")
CLEANED_SOLD_SQL = (f"SELECT *, {_INVALID_FLAGS} FROM (SELECT * REPLACE ({_DATE_REPLACE}, {_SOLD_NUM}) "
                    f"FROM ({COMBINED_SOLD_SQL}))")
CLEANED_LISTINGS_SQL = (f"SELECT *, {_INVALID_FLAGS} FROM (SELECT * REPLACE ({_DATE_REPLACE}, {_LISTING_NUM}) "
                        f"FROM ({COMBINED_LISTINGS_SQL}))")
_QUALITY_FLAGS = (
    "coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag, "
    "coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag, "
    "(coalesce(ListingContractDate > CloseDate, false) OR coalesce(PurchaseContractDate > CloseDate, false) "
    " OR coalesce(ListingContractDate > PurchaseContractDate, false)) AS negative_timeline_flag, "
    "(Latitude IS NULL OR Longitude IS NULL) AS missing_coords_flag, "
    "coalesce(Latitude = 0 OR Longitude = 0, false) AS zero_coords_flag, "
    "coalesce(Longitude > 0, false) AS invalid_longitude_flag, "
    "NOT coalesce(Latitude BETWEEN 32.5 AND 42 AND Longitude BETWEEN -124 AND -114, false) AS out_of_state_flag")
FLAGGED_SOLD_SQL = f"SELECT *, {_QUALITY_FLAGS} FROM ({CLEANED_SOLD_SQL})"
FLAGGED_LISTINGS_SQL = f"SELECT *, {_QUALITY_FLAGS} FROM ({CLEANED_LISTINGS_SQL})"
ENGINEERED_SOLD_SQL = f"""SELECT *, coalesce(listing_to_contract_days < 0, false) AS invalid_listing_to_contract_flag,
  coalesce(contract_to_close_days < 0, false) AS invalid_contract_to_close_flag
FROM (SELECT *, coalesce(OriginalListPrice = 0, false) AS invalid_original_list_price_flag,
  CASE WHEN NOT coalesce(OriginalListPrice = 0, false) THEN ClosePrice / OriginalListPrice END AS price_ratio,
  CASE WHEN NOT coalesce(OriginalListPrice = 0, false) THEN ClosePrice / OriginalListPrice END
    AS close_to_original_list_ratio,
  CASE WHEN NOT invalid_living_area_flag THEN ClosePrice / LivingArea END AS price_per_sqft,
  DaysOnMarket AS days_on_market, strftime(CloseDate, '%Y%m') AS YrMo,
  floor(date_diff('second', ListingContractDate, PurchaseContractDate) / 86400.0)::BIGINT
    AS listing_to_contract_days,
  floor(date_diff('second', PurchaseContractDate, CloseDate) / 86400.0)::BIGINT AS contract_to_close_days
FROM ({FLAGGED_SOLD_SQL}))"""

CLEAN_RATES_SQL = f"""SELECT date, rate_30yr_fixed FROM (
  SELECT try_strptime(trim(observation_date), '%Y-%m-%d')::DATE AS date,
         {text_num_sql('MORTGAGE30US')} AS rate_30yr_fixed FROM rate_weekly)
WHERE date IS NOT NULL AND rate_30yr_fixed IS NOT NULL"""
MONTHLY_RATES_SQL = f"""WITH c AS ({CLEAN_RATES_SQL}),
m AS (SELECT date_trunc('month', date)::TIMESTAMP AS m, avg(rate_30yr_fixed) AS r FROM c GROUP BY 1),
span AS (SELECT min(date_trunc('month', date))::TIMESTAMP AS lo, max(date_trunc('month', date))::TIMESTAMP AS hi
         FROM c),
spine AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM span)
SELECT strftime(spine.m, '%Y-%m') AS year_month, {round_sql('m.r', 4)} AS rate_30yr_fixed
FROM spine LEFT JOIN m ON spine.m = m.m ORDER BY 1"""


def enriched_sql(combined_sql: str, date_col: str) -> str:
    return (f"SELECT c.*, r.rate_30yr_fixed FROM (SELECT *, strftime({date_sql(date_col)}, '%Y-%m') AS year_month "
            f"FROM ({combined_sql})) c LEFT JOIN ({MONTHLY_RATES_SQL}) r ON c.year_month = r.year_month")


_R = "6378137.0"
UNIFIED_DISTRICTS_SQL = f"""SELECT feature_id, DistrictName,
  CASE WHEN crs = 'EPSG:3857' THEN list_transform(coordinates, lambda p: list_transform(p, lambda r: list_transform(r,
    lambda v: [degrees(v[1] / {_R}), degrees(2 * atan(exp(v[2] / {_R})) - pi() / 2)])))
  ELSE coordinates END AS coordinates
FROM school_districts WHERE DistrictType = 'Unified' AND (crs IS NULL OR crs IN ('EPSG:4326', 'EPSG:3857'))"""
# Brute force: every distinct point against every edge of every part.
POINT_MATCHES_SQL = f"""WITH d AS ({UNIFIED_DISTRICTS_SQL}),
p AS (SELECT feature_id, DistrictName, unnest(coordinates) AS rings, unnest(range(1, len(coordinates) + 1)) AS part
      FROM d),
r AS (SELECT feature_id, DistrictName, part, unnest(rings) AS ring, unnest(range(0, len(rings))) AS hole FROM p),
v AS (SELECT feature_id, DistrictName, part, ring, hole, unnest(range(1, len(ring) + 1)) AS i FROM r),
e AS (SELECT feature_id, DistrictName, part, hole, ring[i][1] AS x1, ring[i][2] AS y1,
             ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2 FROM v),
pts AS (SELECT DISTINCT Longitude AS px, Latitude AS py FROM ({CLEANED_SOLD_SQL})
        WHERE Longitude IS NOT NULL AND Latitude IS NOT NULL),
t AS (SELECT px, py, feature_id, DistrictName, part, hole,
        sum(CASE WHEN ((y1 > py) <> (y2 > py)) AND (CASE WHEN y2 > y1 THEN (px - x1) * (y2 - y1) < (x2 - x1) * (py - y1)
                 ELSE (px - x1) * (y2 - y1) > (x2 - x1) * (py - y1) END) THEN 1 ELSE 0 END) AS crossings,
        bool_or(px BETWEEN least(x1, x2) AND greatest(x1, x2) AND py BETWEEN least(y1, y2) AND greatest(y1, y2)
                AND (px - x1) * (y2 - y1) = (x2 - x1) * (py - y1)) AS on_edge
      FROM pts CROSS JOIN e GROUP BY ALL)
SELECT DISTINCT px AS Longitude, py AS Latitude, feature_id, DistrictName FROM t
GROUP BY px, py, feature_id, DistrictName, part HAVING bool_and((crossings % 2 = 1) = (hole = 0)) AND NOT bool_or(on_edge)"""


def with_district_sql(rows_sql: str) -> str:
    return (f"SELECT s.*, m.DistrictName FROM ({rows_sql}) s LEFT JOIN (SELECT Longitude, Latitude, "
            f"arg_min(DistrictName, feature_id) AS DistrictName FROM ({POINT_MATCHES_SQL}) GROUP BY ALL) m "
            "ON s.Longitude = m.Longitude AND s.Latitude = m.Latitude")

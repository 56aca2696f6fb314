"""Sold feature engineering, school-district assignment and segment summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators import spatial, stats
from homestat.operators.features import FEATURE_COLUMNS, engineer_features
from homestat.operators.market import representative_sample, segment_summary, top_segments
from homestat.operators.profiling import flag_summary, value_counts
from homestat.plans.common import (
    CLEANED_SOLD_SQL,
    ENGINEERED_SOLD_SQL,
    POINT_MATCHES_SQL,
    UNIFIED_DISTRICTS_SQL,
    cleaned,
    district_index,
    engineered,
    engineered_with_district,
    flagged,
    pct_sql,
    with_district_sql,
    written,
)
from homestat.sources.files import saved
from homestat.sources.tables import DISTRICT_TABLE, SOLD, read_table

SAMPLE_COLUMNS = ("CloseDate", "ClosePrice", "OriginalListPrice", "LivingArea", "price_ratio", "price_per_sqft",
                  "YrMo", "listing_to_contract_days", "contract_to_close_days", "DistrictName", "PropertyType",
                  "CountyOrParish")


def sold_feature_engineering(spark: SparkSession, base_dir: str, as_of=None,
                             cell: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Flagged sold rows with ratios, price per square foot, close month, durations and district."""
    index = district_index(spark, base_dir, cell)
    return written(flagged(spark, base_dir, SOLD, as_of),
                   lambda rows: spatial.assign_district(engineer_features(rows), index, cell=cell), "sold-features")


def feature_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Minimum, maximum, mean and exact median of each engineered sold feature."""
    df = engineered(spark, base_dir, as_of).select(*[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])
    aggs = [f(c).alias(f"{name}_{c}") for c in FEATURE_COLUMNS for name, f in (("lo", F.min), ("hi", F.max), ("mean", F.avg))]
    row = stats.summarise(df, [], aggs, {f"q_{c}": F.col(c) for c in FEATURE_COLUMNS}, [0.5])
    return row.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"lo_{c}").alias("min"), F.col(f"hi_{c}").alias("max"),
        F.col(f"mean_{c}").alias("mean"), F.col(f"q_{c}")[0].alias("median")) for c in FEATURE_COLUMNS])))


ENGINEERED_FLAGS = ("invalid_original_list_price_flag", "invalid_listing_to_contract_flag", "invalid_contract_to_close_flag")


def engineered_flag_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Count and share of sold rows raising each flag that feature engineering adds."""
    return flag_summary(engineered(spark, base_dir, as_of), ENGINEERED_FLAGS, SOLD).drop("feed")


ENGINEERED_FLAG_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS flag, count(*) FILTER ({name}) AS flagged, count(*) AS rows, "
    f"{pct_sql(f'count(*) FILTER ({name})', 'count(*)')} AS flagged_pct FROM ({ENGINEERED_SOLD_SQL})"
    for name in ENGINEERED_FLAGS)


def close_month_counts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sold rows per close month (YYYYMM); rows without a close date form their own group."""
    return value_counts(engineered(spark, base_dir, as_of), "YrMo", order="key")


def segment_summary_by_property_type(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sold price, price per square foot, days on market and price ratio per property type."""
    found = saved(segment_summary(engineered(spark, base_dir, as_of), "PropertyType"), "property-type-summary")
    return found.orderBy(F.desc("record_count"), F.asc_nulls_last("PropertyType"))


def segment_summary_top_counties(spark: SparkSession, base_dir: str, as_of=None, n: int = 15) -> DataFrame:
    """The same measures for the ``n`` counties with most sold rows, by median price."""
    found = saved(top_segments(engineered(spark, base_dir, as_of), "CountyOrParish", n), "county-summary")
    return found.orderBy(F.desc_nulls_last("median_close_price"), "CountyOrParish")


def sold_representative_sample(spark: SparkSession, base_dir: str, as_of=None, n: int = 15, seed: int = 42,
                               cell: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Fifteen repeatable sold rows, drawn from district-matched rows when enough exist."""
    rows = engineered_with_district(spark, base_dir, as_of, cell)
    return saved(representative_sample(rows, SAMPLE_COLUMNS, n, seed), "sold-sample")


def district_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """School district features per district type, before the Unified filter."""
    return value_counts(read_table(spark, base_dir, DISTRICT_TABLE), "DistrictType", keep_null=False)


def unified_district_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unified school districts with every polygon in longitude-latitude degrees."""
    return spatial.unified_districts(read_table(spark, base_dir, DISTRICT_TABLE)).orderBy("feature_id")


def district_point_matches(spark: SparkSession, base_dir: str, as_of=None,
                           cell: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Every Unified district strictly containing each distinct sold coordinate pair."""
    points = cleaned(spark, base_dir, SOLD, as_of)
    return spatial.point_matches(points, district_index(spark, base_dir, cell), cell=cell)


def sold_district_assignment(spark: SparkSession, base_dir: str, as_of=None,
                             cell: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """One Unified district name per cleaned sold row (null without coordinates or match)."""
    index = district_index(spark, base_dir, cell)
    return written(cleaned(spark, base_dir, SOLD, as_of), lambda rows: spatial.assign_district(rows, index, cell=cell),
                   "sold-districts")


def spatial_match_report(spark: SparkSession, base_dir: str, as_of=None,
                         cell: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Sold rows matched, unmatched, lacking coordinates and outside every district."""
    return spatial.spatial_match_report(spatial.assign_district(
        cleaned(spark, base_dir, SOLD, as_of), district_index(spark, base_dir, cell), cell=cell))


# Reference SQL (DuckDB) for the jobs above, at the default as_of.
SOLD_FEATURE_ENGINEERING_SQL = ("SELECT source_file, ListingKey, price_ratio, close_to_original_list_ratio, "
                                "invalid_original_list_price_flag, price_per_sqft, days_on_market, YrMo, "
                                "listing_to_contract_days, contract_to_close_days, invalid_listing_to_contract_flag, "
                                f"invalid_contract_to_close_flag FROM ({ENGINEERED_SOLD_SQL})")
FEATURE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c})::DOUBLE AS mean, "
    f"median({c}::DOUBLE) AS median FROM ({ENGINEERED_SOLD_SQL})" for c in FEATURE_COLUMNS)
CLOSE_MONTH_COUNTS_SQL = f"""WITH g AS (SELECT YrMo, count(*) AS count FROM ({ENGINEERED_SOLD_SQL}) GROUP BY ALL)
SELECT YrMo, count, {pct_sql('count', 'sum(count) OVER ()')} AS share_pct FROM g ORDER BY YrMo NULLS LAST"""
_SEGMENT = ("count(ClosePrice) AS record_count, median(ClosePrice) AS median_close_price, "
            "median(price_per_sqft) AS median_price_per_sqft, avg(DaysOnMarket) AS avg_days_on_market, "
            "avg(price_ratio) AS avg_price_ratio")
SEGMENT_BY_PROPERTY_TYPE_SQL = (f"SELECT PropertyType, {_SEGMENT} FROM ({ENGINEERED_SOLD_SQL}) GROUP BY ALL "
                                "ORDER BY record_count DESC, PropertyType")
SEGMENT_TOP_COUNTIES_SQL = f"""WITH top AS (SELECT CountyOrParish FROM ({ENGINEERED_SOLD_SQL})
  WHERE CountyOrParish IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, CountyOrParish LIMIT 15)
SELECT CountyOrParish, {_SEGMENT} FROM ({ENGINEERED_SOLD_SQL}) WHERE CountyOrParish IN (SELECT * FROM top)
GROUP BY ALL ORDER BY median_close_price DESC NULLS LAST, CountyOrParish"""
DISTRICT_TYPE_COUNTS_SQL = """WITH g AS (SELECT DistrictType, count(*) AS count FROM school_districts
  WHERE DistrictType IS NOT NULL GROUP BY ALL)
SELECT DistrictType, count, """ + pct_sql("count", "sum(count) OVER ()") + """ AS share_pct FROM g
ORDER BY count DESC, DistrictType"""
UNIFIED_DISTRICT_LAYER_SQL = f"SELECT * FROM ({UNIFIED_DISTRICTS_SQL}) ORDER BY feature_id"
DISTRICT_POINT_MATCHES_SQL = POINT_MATCHES_SQL
SOLD_DISTRICT_ASSIGNMENT_SQL = (f"SELECT source_file, ListingKey, Longitude, Latitude, DistrictName "
                                f"FROM ({with_district_sql(CLEANED_SOLD_SQL)})")
SPATIAL_MATCH_REPORT_SQL = f"""WITH a AS ({with_district_sql(CLEANED_SOLD_SQL)}),
c AS (SELECT count(*) AS total, count(DistrictName) AS matched, count_if(DistrictName IS NULL) AS unmatched,
        count_if(Longitude IS NULL OR Latitude IS NULL) AS missing_coordinates,
        count_if(DistrictName IS NULL AND Longitude IS NOT NULL AND Latitude IS NOT NULL) AS outside_polygons FROM a)
SELECT metric, count FROM (UNPIVOT c ON COLUMNS(*) INTO NAME metric VALUE count)"""


def district_segment_summary(spark: SparkSession, base_dir: str, as_of=None,
                             cell: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Sold price, price per square foot, days on market and price ratio per assigned
    Unified school district; rows without a district form their own group."""
    return segment_summary(engineered_with_district(spark, base_dir, as_of, cell), "DistrictName")


DISTRICT_SEGMENT_SUMMARY_SQL = (f"SELECT DistrictName, {_SEGMENT} FROM ({with_district_sql(ENGINEERED_SOLD_SQL)}) "
                                "GROUP BY ALL ORDER BY record_count DESC, DistrictName")

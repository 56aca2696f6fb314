"""Cleaning and data-quality jobs over the combined tables of both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.operators import profiling
from homestat.operators.cleaning import (
    COORDINATE_COLUMNS,
    DATE_COLUMNS,
    INVALID_VALUE_FLAGS,
    MEASURE_COLUMNS,
    TIMELINE_FLAGS,
    clean,
    quality_flags,
)
from homestat.operators.market import inverted_dates_part
from homestat.operators.profiling import OVERLAP_GROUPS
from homestat.plans.common import (
    CLEANED_LISTINGS_SQL,
    CLEANED_SOLD_SQL,
    COMBINED_LISTINGS_SQL,
    COMBINED_SOLD_SQL,
    FLAGGED_LISTINGS_SQL,
    FLAGGED_SOLD_SQL,
    date_sql,
    double_sql,
    text_num_sql,
    cleaned,
    combined,
    flagged,
    pct_sql,
    written,
)
from homestat.plans.ingest import union_all
from homestat.sources.monthly import as_date, eligible_files
from homestat.sources.tables import FEEDS, LISTING, MANIFEST_TABLE, SOLD, read_table


COERCED = DATE_COLUMNS + MEASURE_COLUMNS + COORDINATE_COLUMNS


def sold_cleaning(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Combined sold rows with repaired dates and measures and invalid-value flags, and a report of values made null."""
    return written(combined(spark, base_dir, SOLD, as_of), clean, "sold-cleaning", COERCED)


def listings_cleaning(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Combined listing rows with repaired dates and measures and invalid-value flags, and a report of values made null."""
    return written(combined(spark, base_dir, LISTING, as_of), clean, "listings-cleaning", COERCED)


def sold_quality_flags(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Cleaned sold rows with timeline-order and coordinate-quality flags."""
    return written(cleaned(spark, base_dir, SOLD, as_of), quality_flags, "sold-quality-flags")


def listings_quality_flags(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Cleaned listing rows with timeline-order and coordinate-quality flags."""
    return written(cleaned(spark, base_dir, LISTING, as_of), quality_flags, "listings-quality-flags")


def date_coercion_audit(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per feed and date column: filled text values and those that did not parse."""
    return union_all([profiling.date_coercion_audit(combined(spark, base_dir, f, as_of), DATE_COLUMNS, f)
                      for f in FEEDS])


def numeric_coercion_audit(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per feed and measure column: non-null raw values and those numeric repair nulled."""
    cols = MEASURE_COLUMNS + COORDINATE_COLUMNS
    return union_all([profiling.numeric_coercion_audit(combined(spark, base_dir, f, as_of), cols, f)
                      for f in FEEDS])


def constant_empty_columns(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Columns of the combined tables that are constant or entirely empty."""
    return union_all([profiling.constant_empty_columns(combined(spark, base_dir, f, as_of), f) for f in FEEDS])


def combined_columns(spark: SparkSession, base_dir: str, feed: str, as_of=None) -> DataFrame:
    """Column names of a feed's combined table: the union of the eligible files' headers.

    Read from the landing manifest, so the answer follows the files actually in the
    window; repeated-header columns are left out for listings, as ingest drops them.
    """
    manifest = read_table(spark, base_dir, MANIFEST_TABLE)
    names = eligible_files(manifest, feed, as_of).select(F.explode("header").alias("column_name")).distinct()
    if feed == LISTING:
        # k.1 always repeats a header; k_1 does when k is a header too.
        base = names.select(F.concat(F.col("column_name"), F.lit("_1")).alias("column_name"))
        repeats = names.join(F.broadcast(base), "column_name", "left_semi")
        names = (names.where(~F.col("column_name").endswith(".1"))
                 .join(F.broadcast(repeats), "column_name", "left_anti"))
    return names


def overlap_column_groups(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Known overlap groups with two or more members present in each combined table."""
    return union_all([profiling.overlap_groups(combined_columns(spark, base_dir, f, as_of), f) for f in FEEDS])


def missing_value_report(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Missing share of every column of each combined table, flagged above 90%."""
    return union_all([profiling.missing_report(combined(spark, base_dir, f, as_of), f) for f in FEEDS])


def top_missing_columns(spark: SparkSession, base_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The ``k`` most-missing columns of each combined table, ranked."""
    report = missing_value_report(spark, base_dir, as_of)
    w = Window.partitionBy("feed").orderBy(F.desc("missing_count"), F.asc("column_name"))
    return (report.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("feed", F.col("rank").cast("int").alias("rank"), "column_name", "missing_count", "missing_pct")
            .orderBy("feed", "rank"))


def schema_profile(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Type, filled count and null share of every column of each combined table."""
    return union_all([profiling.schema_profile(combined(spark, base_dir, f, as_of), f) for f in FEEDS])


def quality_flag_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Count and share of rows raising each invalid-value and timeline flag, per feed."""
    flags = INVALID_VALUE_FLAGS + TIMELINE_FLAGS
    return union_all([profiling.flag_summary(flagged(spark, base_dir, f, as_of), flags, f)
                      .select("feed", "flag", "flagged", "rows", "flagged_pct") for f in FEEDS])


def geo_quality_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Six coordinate-quality metrics per feed."""
    return union_all([profiling.geo_quality_summary(flagged(spark, base_dir, f, as_of), f) for f in FEEDS])


def date_range_report(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Unparsed, future and pre-2000 values per lifecycle date column and feed."""
    day = as_date(as_of)
    return union_all([profiling.date_range_report(cleaned(spark, base_dir, f, as_of), DATE_COLUMNS, f, day)
                      for f in FEEDS])


def inverted_date_count(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sold rows whose close date precedes the listing contract date."""
    return inverted_dates_part().run(cleaned(spark, base_dir, SOLD, as_of))


# Reference SQL (DuckDB) for the jobs above, at the default as_of.
_FEEDS_SQL = (("Sold", COMBINED_SOLD_SQL, CLEANED_SOLD_SQL, FLAGGED_SOLD_SQL),
              ("Listing", COMBINED_LISTINGS_SQL, CLEANED_LISTINGS_SQL, FLAGGED_LISTINGS_SQL))
_CLEAN_COLS = ("ListingContractDate, PurchaseContractDate, CloseDate, {extra}ClosePrice, ListPrice, "
               "OriginalListPrice, LivingArea, DaysOnMarket, {beds}invalid_close_price_flag, "
               "invalid_living_area_flag, invalid_dom_flag, invalid_beds_flag, invalid_baths_flag")
SOLD_CLEANING_SQL = (f"SELECT source_file, ListingKey, "
                     f"{_CLEAN_COLS.format(extra='ContractStatusChangeDate, ', beds='BedroomsTotal, BathroomsTotalInteger, ')}"
                     f" FROM ({CLEANED_SOLD_SQL})")
LISTINGS_CLEANING_SQL = (f"SELECT source_file, ListingKey, {_CLEAN_COLS.format(extra='', beds='')} "
                         f"FROM ({CLEANED_LISTINGS_SQL})")
_QUALITY_COLS = ("source_file, ListingKey, listing_after_close_flag, purchase_after_close_flag, "
                 "negative_timeline_flag, missing_coords_flag, zero_coords_flag, invalid_longitude_flag, "
                 "out_of_state_flag")
SOLD_QUALITY_FLAGS_SQL = f"SELECT {_QUALITY_COLS} FROM ({FLAGGED_SOLD_SQL})"
LISTINGS_QUALITY_FLAGS_SQL = f"SELECT {_QUALITY_COLS} FROM ({FLAGGED_LISTINGS_SQL})"
DATE_COERCION_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) FILTER (WHERE trim({c}) <> '') AS raw_filled, "
    f"count({date_sql(c)}) AS parsed, count(*) FILTER (WHERE trim({c}) <> '') - count({date_sql(c)}) AS newly_null "
    f"FROM ({comb})"
    for feed, comb, _, _ in _FEEDS_SQL for c in DATE_COLUMNS)
_RAW_TEXT = {("Sold", "ClosePrice"), ("Sold", "LivingArea")}
NUMERIC_COERCION_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, count({c}) AS raw_non_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND "
    f"({text_num_sql(c) if (feed, c) in _RAW_TEXT else double_sql(c)}) IS NULL) AS newly_null FROM ({comb})"
    for feed, comb, _, _ in _FEEDS_SQL for c in MEASURE_COLUMNS + COORDINATE_COLUMNS)
# A value is missing when null, NaN, or blank text; DuckDB expands COLUMNS(*) per column.
_MISSING = ("count_if(COLUMNS(*) IS NULL OR trim(COLUMNS(*)::VARCHAR) = '' "
            "OR coalesce(isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)), false) AND typeof(COLUMNS(*)) = 'DOUBLE')")
MISSING_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, column_name, missing_count::BIGINT AS missing_count,
  {pct_sql('missing_count', f'(SELECT count(*) FROM ({comb}))')} AS missing_pct,
  {pct_sql('missing_count', f'(SELECT count(*) FROM ({comb}))')} > 90 AS flag90
FROM (UNPIVOT (SELECT {_MISSING} FROM ({comb})) ON COLUMNS(*) INTO NAME column_name VALUE missing_count)"""
    for feed, comb, _, _ in _FEEDS_SQL)
TOP_MISSING_COLUMNS_SQL = f"""SELECT feed, rank::INTEGER AS rank, column_name, missing_count, missing_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY missing_count DESC, column_name) AS rank
  FROM ({MISSING_VALUE_REPORT_SQL})) WHERE rank <= 10 ORDER BY feed, rank"""
_NONNULL = ("{'n': count(CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)) "
            "THEN NULL ELSE COLUMNS(*) END), 't': any_value(typeof(COLUMNS(*)))}")
SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, column_name,
  CASE s.t WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(s.t) END AS data_type,
  s.n AS non_null, (SELECT count(*) FROM ({comb})) - s.n AS null_count,
  {pct_sql(f'(SELECT count(*) FROM ({comb})) - s.n', f'(SELECT count(*) FROM ({comb}))')} AS null_pct
FROM (UNPIVOT (SELECT {_NONNULL} FROM ({comb})) ON COLUMNS(*) INTO NAME column_name VALUE s)"""
    for feed, comb, _, _ in _FEEDS_SQL)
_CONST = ("{'n': count(CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)) "
          "THEN NULL ELSE COLUMNS(*) END), "
          "'d': count(DISTINCT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)) "
          "THEN NULL ELSE COLUMNS(*) END)}")
CONSTANT_EMPTY_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, column_name, s.d <= 1 AS is_constant, s.n = 0 AS is_empty
FROM (UNPIVOT (SELECT {_CONST} FROM ({comb})) ON COLUMNS(*) INTO NAME column_name VALUE s) WHERE s.d <= 1"""
    for feed, comb, _, _ in _FEEDS_SQL)
_GROUPS_VALUES = ", ".join(f"('{g}', {gi}, {pos}, '{c}')" for gi, (g, cols) in enumerate(OVERLAP_GROUPS)
                           for pos, c in enumerate(cols))
OVERLAP_COLUMN_GROUPS_SQL = f"""WITH g(group_name, group_pos, pos, column_name) AS (VALUES {_GROUPS_VALUES}),
h AS (SELECT DISTINCT feed, unnest(header) AS column_name FROM feed_files
      WHERE year_month BETWEEN '2024-01' AND '2026-12'),
h2 AS (SELECT * FROM h WHERE NOT (feed = 'Listing' AND (column_name LIKE '%.1'
       OR (column_name LIKE '%\\_1' ESCAPE '\\' AND left(column_name, -2) IN
           (SELECT column_name FROM h WHERE feed = 'Listing')))))
SELECT feed, group_name, list(column_name ORDER BY pos) AS present_columns
FROM g JOIN h2 USING (column_name) GROUP BY feed, group_name, group_pos HAVING count(*) >= 2
ORDER BY feed, group_pos"""
QUALITY_FLAG_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{f}' AS flag, count_if({f}) AS flagged, count(*) AS rows, "
    f"{pct_sql(f'count_if({f})', 'count(*)')} AS flagged_pct FROM ({flagged_sql})"
    for feed, _, _, flagged_sql in _FEEDS_SQL for f in INVALID_VALUE_FLAGS + TIMELINE_FLAGS)
_GEO = (("Total Rows", "true"), ("Valid Coordinates", "NOT (missing_coords_flag OR zero_coords_flag OR "
                                                     "invalid_longitude_flag OR out_of_state_flag)"),
        ("Missing Coordinates", "missing_coords_flag"), ("Zero Coordinates", "zero_coords_flag"),
        ("Invalid Longitude", "invalid_longitude_flag"), ("Out of State", "out_of_state_flag"))
GEO_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{label}' AS metric, count_if({cond}) AS count, "
    f"{pct_sql(f'count_if({cond})', 'count(*)')} AS percent FROM ({flagged_sql})"
    for feed, _, _, flagged_sql in _FEEDS_SQL for label, cond in _GEO)
DATE_RANGE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, count_if({c} IS NULL) AS unparsed_rows, "
    f"count_if({c} > TIMESTAMP '2027-01-10') AS future_date, count_if({c} < TIMESTAMP '2000-01-01') AS before_2000 "
    f"FROM ({cleaned_sql})"
    for feed, _, cleaned_sql, _ in _FEEDS_SQL for c in DATE_COLUMNS)
INVERTED_DATE_COUNT_SQL = f"SELECT count_if(CloseDate < ListingContractDate) AS inverted_rows FROM ({CLEANED_SOLD_SQL})"

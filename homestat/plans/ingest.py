"""Ingest jobs: the combined Residential tables, the monthly load audit, the category mix
before the Residential filter, and the row-conservation audit of every stage."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.operators.cleaning import clean, drop_repeated_headers, quality_flags, residential
from homestat.operators.features import engineer_features
from homestat.operators.market import conformance_part
from homestat.operators.profiling import value_counts
from homestat.operators.spatial import DEFAULT_CELL_DEGREES, assign_district
from homestat.plans.common import (
    COMBINED_LISTINGS_SQL,
    COMBINED_SOLD_SQL,
    ConservationError,
    combined,
    district_index,
    landed_rows,
    observed,
    pct_sql,
)
from homestat.session import new_run_dir
from homestat.sources.files import saved
from homestat.sources.monthly import file_name, file_name_col, monthly_rows, window_months
from homestat.sources.tables import FEED_TABLES, FEEDS, LISTING, MANIFEST_TABLE, SOLD, read_table
from homestat.streaming.state import read_current_state, upsert


log = logging.getLogger(__name__)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _write_combined(spark: SparkSession, base_dir: str, feed: str, as_of) -> DataFrame:
    """Write the combined table of a feed, check that the union holds each file's rows, and return it as written."""
    union, seen = observed(monthly_rows(spark, base_dir, feed, as_of))
    rows, kept = observed(residential(union))
    table = saved(drop_repeated_headers(rows) if feed == LISTING else rows, f"{feed.lower()}-combined")
    landed = landed_rows(spark, base_dir, feed, as_of)
    if seen.get["rows"] != landed:
        raise ConservationError(f"{feed}: files hold {landed} rows, their union {seen.get['rows']}")
    log.info("%s: %d of %d rows are Residential", feed, kept.get["rows"], landed)
    return table


def sold_monthly_ingest(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every sold export from the first ingest month through the last completed month,
    Residential rows only, repeats kept, values untouched."""
    return _write_combined(spark, base_dir, SOLD, as_of)


def listings_monthly_ingest(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every listing export in the ingest window, Residential only, repeated headers dropped."""
    return _write_combined(spark, base_dir, LISTING, as_of)


def monthly_load_audit(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per feed and month of the ingest window: the expected file, whether it landed, its rows.

    ``file_rows`` counts every line of the file before any filter; null when not loaded.
    """
    months = window_months(spark, as_of)
    manifest = read_table(spark, base_dir, MANIFEST_TABLE).select("file_name", F.lit(True).alias("loaded"))
    frames = []
    for feed in FEEDS:
        spine = months.select(F.lit(feed).alias("feed"), "year_month",
                              file_name_col(feed, F.col("year_month")).alias("file_name"))
        table = read_table(spark, base_dir, FEED_TABLES[feed]).select("source_file")
        wanted = spine.select(F.col("file_name").alias("source_file"))
        counts = (table.join(F.broadcast(wanted), "source_file", "left_semi")
                  .groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("_rows")))
        frames.append(spine.join(F.broadcast(manifest), "file_name", "left").join(counts, "file_name", "left"))
    loaded = F.coalesce(F.col("loaded"), F.lit(False))
    return (union_all(frames)
            .select("feed", "year_month", "file_name", loaded.alias("loaded"),
                    F.when(loaded, F.coalesce(F.col("_rows"), F.lit(0))).cast("bigint").alias("file_rows"))
            .orderBy("feed", "year_month"))


def property_type_counts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Property-type mix of the eligible export rows before the Residential filter."""
    return union_all([value_counts(monthly_rows(spark, base_dir, feed, as_of), "PropertyType", feed)
                      for feed in FEEDS])


def residential_conformance(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Whether each combined table holds only Residential rows, and how many do not."""
    return union_all([conformance_part().run(combined(spark, base_dir, feed, as_of), {"feed": F.lit(feed)})
                      for feed in FEEDS])


def listings_status_counts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Combined Residential listing rows per MLS status (every snapshot counts)."""
    return value_counts(combined(spark, base_dir, LISTING, as_of), "MlsStatus")


def row_count_audit(spark: SparkSession, base_dir: str, as_of=None,
                    cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Rows entering and leaving every stage of each feed; only the Residential filter may remove rows.

    The stages run as built, in one pass per feed: ``observe`` counts the rows leaving
    each stage and a ``noop`` sink drives the pass (columns are pruned to what the stages
    need).  The union stage is checked against the sum of per-file row counts.
    """
    audit = []
    for feed in FEEDS:
        eligible = monthly_rows(spark, base_dir, feed, as_of)
        per_file = landed_rows(spark, base_dir, feed, as_of)
        union_df, o_union = observed(eligible)
        res = residential(union_df)
        res = drop_repeated_headers(res) if feed == LISTING else res
        res, o_res = observed(res)
        cleaned_df, o_clean = observed(clean(res))
        last, o_flags = observed(quality_flags(cleaned_df))
        watched = [o_union, o_res, o_clean, o_flags]
        if feed == SOLD:
            featured, o_feat = observed(engineer_features(last))
            last, o_dist = observed(assign_district(featured, district_index(spark, base_dir, cell), cell=cell))
            watched += [o_feat, o_dist]
        last.select(F.lit(1).alias("one")).write.format("noop").mode("overwrite").save()
        n = [o.get["rows"] for o in watched]
        names = ["residential_filter", "cleaning", "quality_flags", "features", "district_join"]
        audit.append((feed, "union", per_file, n[0]))
        audit += [(feed, stage, n[i], n[i + 1]) for i, stage in enumerate(names[:len(n) - 1])]
    table = spark.createDataFrame(audit, "feed string, stage string, rows_in bigint, rows_out bigint")
    removed = F.col("rows_in") - F.col("rows_out")
    return table.select("feed", "stage", "rows_in", "rows_out", removed.alias("removed"),
                        (removed == 0).alias("conserved"))


def listings_current_state_upsert(spark: SparkSession, base_dir: str, as_of=None, state_dir: str | None = None,
                                  months: list[str] | None = None) -> DataFrame:
    """Upsert the monthly listing exports into the table of each listing's latest snapshot, and return that table.

    ``state_dir`` holds the table between runs (default: a new one), of which only parts with changed listings are
    rewritten.  ``months`` ('YYYY-MM') names the exports to apply, in any order and as often as wanted; default all.
    """
    rows = combined(spark, base_dir, LISTING, as_of)
    if months is not None:
        rows = rows.where(F.col("source_file").isin([file_name(LISTING, month) for month in months]))
    state_dir = state_dir or f"{new_run_dir(spark, 'listings')}/current-state"
    log.info("%d parts of the current state rewritten", len(upsert(rows, state_dir)))
    return read_current_state(spark, state_dir, T.StructType([*rows.schema.fields, T.StructField("bucket", T.IntegerType())]))


# Reference SQL (DuckDB) for the jobs above, at the default as_of.
_ELIGIBLE_ROWS = ("SELECT 'Sold' AS feed, * EXCLUDE (ListPrice_1) FROM (SELECT *, NULL::DOUBLE AS ListPrice_1 FROM "
                  "mls_sold) WHERE source_file IN (SELECT file_name FROM feed_files WHERE feed = 'Sold' AND year_month "
                  "BETWEEN '2024-01' AND '2026-12') UNION ALL BY NAME SELECT 'Listing' AS feed, * EXCLUDE (ListPrice_1) "
                  "FROM mls_listings WHERE source_file IN (SELECT file_name FROM feed_files WHERE feed = 'Listing' AND "
                  "year_month BETWEEN '2024-01' AND '2026-12')")
SOLD_MONTHLY_INGEST_SQL = ("SELECT source_file, ListingKey, ListingKeyNumeric, PropertyType, CountyOrParish, "
                           f"ClosePrice, CloseDate FROM ({COMBINED_SOLD_SQL})")
LISTINGS_MONTHLY_INGEST_SQL = ("SELECT source_file, ListingKey, ListingKeyNumeric, PropertyType, MlsStatus, "
                               f"ListPrice, ListingContractDate FROM ({COMBINED_LISTINGS_SQL})")
MONTHLY_LOAD_AUDIT_SQL = """WITH months AS (
  SELECT strftime(range, '%Y-%m') AS year_month
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)),
spine AS (SELECT f.feed, m.year_month, 'CRMLS' || f.feed || replace(m.year_month, '-', '') || '.csv' AS file_name
          FROM months m CROSS JOIN (VALUES ('Sold'), ('Listing')) f(feed)),
counts AS (SELECT source_file, count(*) AS n FROM mls_sold GROUP BY 1
           UNION ALL SELECT source_file, count(*) FROM mls_listings GROUP BY 1)
SELECT s.feed, s.year_month, s.file_name, (f.file_name IS NOT NULL) AS loaded,
       CASE WHEN f.file_name IS NOT NULL THEN coalesce(c.n, 0) END::BIGINT AS file_rows
FROM spine s LEFT JOIN feed_files f ON f.file_name = s.file_name LEFT JOIN counts c ON c.source_file = s.file_name
ORDER BY 1, 2"""
PROPERTY_TYPE_COUNTS_SQL = f"""WITH g AS (SELECT feed, PropertyType, count(*) AS count FROM ({_ELIGIBLE_ROWS})
  GROUP BY ALL)
SELECT feed, PropertyType, count, {pct_sql('count', 'sum(count) OVER (PARTITION BY feed)')} AS share_pct
FROM g ORDER BY feed, count DESC, PropertyType"""
RESIDENTIAL_CONFORMANCE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed,
  coalesce(bool_and(PropertyType = 'Residential') FILTER (WHERE PropertyType IS NOT NULL), true) AS all_residential,
  {pct_sql("count(*) FILTER (WHERE PropertyType = 'Residential')", 'count(*)')} AS residential_share_pct,
  count(*) - count(*) FILTER (WHERE PropertyType = 'Residential') AS non_residential_rows FROM ({sql})"""
    for feed, sql in (("Sold", COMBINED_SOLD_SQL), ("Listing", COMBINED_LISTINGS_SQL)))
LISTINGS_STATUS_COUNTS_SQL = f"""WITH g AS (SELECT MlsStatus, count(*) AS count FROM ({COMBINED_LISTINGS_SQL})
  GROUP BY ALL)
SELECT MlsStatus, count, {pct_sql('count', 'sum(count) OVER ()')} AS share_pct FROM g ORDER BY count DESC, MlsStatus"""
ROW_COUNT_AUDIT_SQL = f"""WITH n AS (SELECT feed, count(*) AS union_rows,
    count(*) FILTER (WHERE PropertyType = 'Residential') AS res FROM ({_ELIGIBLE_ROWS}) GROUP BY feed),
s AS (SELECT feed, 'union' AS stage, union_rows AS rows_in, union_rows AS rows_out FROM n
  UNION ALL SELECT feed, 'residential_filter', union_rows, res FROM n
  UNION ALL SELECT feed, 'cleaning', res, res FROM n
  UNION ALL SELECT feed, 'quality_flags', res, res FROM n
  UNION ALL SELECT feed, 'features', res, res FROM n WHERE feed = 'Sold'
  UNION ALL SELECT feed, 'district_join', res, res FROM n WHERE feed = 'Sold')
SELECT feed, stage, rows_in, rows_out, rows_in - rows_out AS removed, rows_in = rows_out AS conserved FROM s"""
LISTINGS_CURRENT_STATE_SQL = f"""SELECT ListingKey, ListingKeyNumeric, source_file, MlsStatus, ListPrice,
  ModificationTimestamp FROM (SELECT *, row_number() OVER (PARTITION BY ListingKey
    ORDER BY ModificationTimestamp DESC NULLS LAST, regexp_extract(source_file, '(\\d{{6}})\\.[A-Za-z]+$', 1) DESC) AS rn
  FROM ({COMBINED_LISTINGS_SQL}) WHERE ListingKey IS NOT NULL) WHERE rn = 1"""

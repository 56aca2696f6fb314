"""From the files as delivered to enriched tables: monthly CSV exports, the rate CSV and district GeoJSON."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.functions.numeric import repaired_double
from homestat.operators.cleaning import COORDINATE_COLUMNS, enforce_numeric
from homestat.operators.enrichment import enrich_monthly_rate
from homestat.operators.spatial import assign_district
from homestat.plans.common import FEED_RATE_DATE, ConservationError, combined, district_index, monthly_rates, observed
from homestat.session import new_run_dir
from homestat.sources.files import scan_geojson, scan_rate_csv, write_table
from homestat.sources.monthly import csv_files, scan_csv_files
from homestat.sources.tables import DISTRICT_TABLE, FEED_TABLES, FEEDS, LISTING, MANIFEST_TABLE, RATE_TABLE, SOLD, read_table, table_path

log = logging.getLogger(__name__)

# Columns that the jobs need, for when no export has them.
NEEDED = ("ListingKey", "PropertyType", "ListPrice", "UnparsedAddress", "Latitude", "Longitude", *FEED_RATE_DATE.values())


def land_raw_files(spark: SparkSession, exports_dir: str, rates_csv: str, districts_dir: str, base_dir: str) -> DataFrame:
    """Land all delivered files as the tables that the other jobs take, in the new folder ``base_dir``.

    Exports are aligned by column name, and what landed from each file is compared with the rows read from all of them.
    Values stay text.  Returns the manifest with ``landed_rows`` per file; a file without rows has landed as well.
    """
    write_table(csv_files(spark, exports_dir), table_path(base_dir, MANIFEST_TABLE))
    manifest = read_table(spark, base_dir, MANIFEST_TABLE)
    counts = []
    for feed in FEEDS:
        rows, read = observed(scan_csv_files(spark, exports_dir, manifest.where(F.col("feed") == feed)))
        missing = {c: F.lit(None).cast("string") for c in NEEDED if c not in rows.columns}
        write_table(rows.withColumns(missing), table_path(base_dir, FEED_TABLES[feed]))
        landed = read_table(spark, base_dir, FEED_TABLES[feed]).groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("landed_rows"))
        per_file = manifest.where(F.col("feed") == feed).join(landed, "file_name", "left").fillna(0, ["landed_rows"])
        total = per_file.agg(F.sum("landed_rows")).first()[0] or 0
        if total != read.get["rows"]:
            raise ConservationError(f"{feed}: files hold {read.get['rows']} rows, {total} have landed")
        log.info("%s: %d rows landed", feed, total)
        counts.append(per_file)
    write_table(scan_rate_csv(spark, rates_csv), table_path(base_dir, RATE_TABLE))
    write_table(scan_geojson(spark, districts_dir), table_path(base_dir, DISTRICT_TABLE))
    return counts[0].union(counts[1])


def raw_files_refresh(spark: SparkSession, exports_dir: str, rates_csv: str, districts_dir: str, out_dir: str | None = None,
                      as_of=None) -> DataFrame:
    """Build both rate-enriched Residential tables from the delivered files, sold rows with their school district.

    The landed tables and ``sold_enriched`` and ``listing_enriched`` lie in ``out_dir``, by default a new folder of the
    shared work folder.  Returns the main columns of both enriched tables, one row per Residential export line in the
    ingest window; months without a file are skipped.
    """
    out = out_dir or new_run_dir(spark, "raw-files")
    land_raw_files(spark, exports_dir, rates_csv, districts_dir, out)
    tables = []
    for feed in FEEDS:
        rows = enrich_monthly_rate(combined(spark, out, feed, as_of), FEED_RATE_DATE[feed], monthly_rates(spark, out))
        if feed == SOLD:
            rows = assign_district(enforce_numeric(rows, COORDINATE_COLUMNS), district_index(spark, out))
        path = f"{out}/{feed.lower()}_enriched"
        write_table(rows, path)
        table = spark.read.parquet(path)
        district = F.lit(None).cast("string") if feed == LISTING else F.col("DistrictName")
        tables.append(table.select(F.lit(feed).alias("feed"), "source_file", "ListingKey", repaired_double("ListPrice", T.StringType()).alias("ListPrice"),
                                   "UnparsedAddress", "year_month", "rate_30yr_fixed", district.alias("DistrictName")))
    return tables[0].union(tables[1])

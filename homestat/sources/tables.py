"""Names and readers of the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOLD_TABLE = "mls_sold"
LISTINGS_TABLE = "mls_listings"
RATE_TABLE = "rate_weekly"
DISTRICT_TABLE = "school_districts"
MANIFEST_TABLE = "feed_files"
HISTORY_TABLE = "mls_status_history"

SOLD = "Sold"
LISTING = "Listing"
FEEDS = (SOLD, LISTING)

# Monthly export tables by feed name as it appears in the landing manifest.
FEED_TABLES = {SOLD: SOLD_TABLE, LISTING: LISTINGS_TABLE}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))

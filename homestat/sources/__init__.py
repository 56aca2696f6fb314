"""Readers and writers: landed tables, monthly exports, rate series and district polygons."""

from homestat.sources.files import scan_csv, scan_geojson, scan_rate_csv, union_by_name, write_csv, write_table
from homestat.sources.monthly import (
    DEFAULT_AS_OF,
    INGEST_START,
    eligible_files,
    file_name,
    last_complete_month,
    monthly_rows,
    scan_monthly_csv,
    window_months,
)
from homestat.sources.tables import (
    DISTRICT_TABLE,
    FEEDS,
    LISTING,
    LISTINGS_TABLE,
    MANIFEST_TABLE,
    RATE_TABLE,
    SOLD,
    SOLD_TABLE,
    read_table,
)

__all__ = [
    "scan_csv", "scan_geojson", "scan_rate_csv", "union_by_name", "write_csv", "write_table",
    "DEFAULT_AS_OF", "INGEST_START", "eligible_files", "file_name", "last_complete_month",
    "monthly_rows", "scan_monthly_csv", "window_months",
    "DISTRICT_TABLE", "FEEDS", "LISTING", "LISTINGS_TABLE", "MANIFEST_TABLE", "RATE_TABLE",
    "SOLD", "SOLD_TABLE", "read_table",
]

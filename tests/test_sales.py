"""Hand-worked results of the sales and relisting reports, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from homestat.plans.relisting import listing_relist_detection
from homestat.plans.sales import agent_market_share, sold_listing_reconciliation

SOLD_FILE, LATER_FILE, LISTING_FILE = "CRMLSSold202401.csv", "CRMLSSold202402.csv", "CRMLSListing202401.csv"
SOLD = ("ListingKey string, source_file string, PropertyType string, ModificationTimestamp timestamp_ntz, ClosePrice string, "
        "CloseDate string, CountyOrParish string, ListAgentKey string")
LISTED = ("ListingKey string, source_file string, PropertyType string, ModificationTimestamp timestamp_ntz, "
          "ClosePrice double, CloseDate string, MlsStatus string, ListPrice_1 double, ListPrice double")


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)


@pytest.fixture
def feeds(spark, tmp_dir):
    home = "Residential"
    sold = [("a", SOLD_FILE, home, day(1), "100", "1/5/2024", "North", "x"),
            ("a", SOLD_FILE, home, day(1), "100", "1/5/2024", "North", "x"),  # exported twice
            ("a", LATER_FILE, home, day(2), "300", "1/6/2024", "North", "x"),  # corrected a month later
            ("b", SOLD_FILE, home, day(1), "300", "2024-01-09", "North", "y"),
            ("c", SOLD_FILE, home, day(1), "400", "2024-01-09", "North", "z"),
            ("d", SOLD_FILE, home, day(1), "TBD", "2024-01-09", "North", "z"),
            ("e", SOLD_FILE, home, day(1), "900", "2024-01-09", None, "z"),
            ("f", SOLD_FILE, "Land", day(1), "900", "2024-01-09", "North", "z")]
    listed = [("a", LISTING_FILE, home, day(1), 250.0, "1/5/2024", "Closed", None, 1.0),
              ("b", LISTING_FILE, home, day(1), None, None, "Active", None, 1.0),
              ("g", LISTING_FILE, home, day(1), 700.0, "1/5/2024", "Closed", None, 1.0),
              ("h", LISTING_FILE, home, day(1), None, None, None, None, 1.0)]
    spark.createDataFrame(sold, SOLD).write.parquet(f"{tmp_dir}/mls_sold.parquet")
    spark.createDataFrame(listed, LISTED).write.parquet(f"{tmp_dir}/mls_listings.parquet")
    files = [(SOLD_FILE, "Sold", "2024-01"), (LATER_FILE, "Sold", "2024-02"), (LISTING_FILE, "Listing", "2024-01")]
    spark.createDataFrame(files, "file_name string, feed string, year_month string").write.parquet(
        f"{tmp_dir}/feed_files.parquet")
    return tmp_dir


def test_each_sale_counts_once_and_ties_share_a_rank(spark, feeds):
    got = {r["ListAgentKey"]: tuple(r)[3:] for r in agent_market_share(spark, feeds).collect()}
    assert got == {"z": (1, 400.0, 40.0, 1), "x": (1, 300.0, 30.0, 2), "y": (1, 300.0, 30.0, 2)}


def test_feeds_are_reconciled_per_listing(spark, feeds):
    got = {r["ListingKey"]: tuple(r)[1:] for r in sold_listing_reconciliation(spark, feeds).collect()}
    assert got == {"a": ("both", 50.0, 1), "b": ("not_closed", None, None), "c": ("sold_only", None, None),
                   "d": ("sold_only", None, None), "e": ("sold_only", None, None), "g": ("listing_only", None, None)}


def test_relisting_follows_the_last_listing_at_the_address(spark, tmp_dir):
    home = "Residential"
    rows = [(1, "a", home, "North", "1 Oak  St", "Active", day(0), 500.0),
            (2, "a", home, "North", "1 Oak St", "Withdrawn", day(3, 12), 480.0),
            (3, "b", home, "North", " 1 OAK St ", "Active", day(9), 450.0),  # relisted after 5.5 days, for less
            (4, "a", home, "North", "1 Oak St", "Active", day(10), 480.0),  # too late to matter
            (5, "c", home, "North", "1 oak st", "Active", day(12), 400.0),  # b is still active
            (6, "d", home, "North", " ", "Expired", day(1), 1.0),
            (7, "e", home, "North", " ", "Active", day(2), 1.0),  # blank addresses match nothing
            (8, "f", "Land", "North", "1 Oak St", "Active", day(11), 1.0),
            (9, "g", home, None, None, "Active", day(2), None)]
    spark.createDataFrame(rows, "HistoryKey long, ListingKey string, PropertyType string, CountyOrParish string, "
                                "UnparsedAddress string, MlsStatus string, StatusChangeTimestamp timestamp_ntz, "
                                "ListPrice double").write.parquet(f"{tmp_dir}/mls_status_history.parquet")
    got = {tuple(r) for r in listing_relist_detection(spark, tmp_dir).collect()}
    assert got == {("North", "2024-01", 5, 1, 5.0, 1), (None, "2024-01", 1, 0, None, 0)}

"""Cleaning operators keep every row and raise never-null flags."""

from __future__ import annotations

import datetime as dt

from homestat.operators import cleaning
from homestat.operators.features import engineer_features

# Rows are made up for the test.
SCHEMA = ("ClosePrice string, LivingArea string, ListPrice double, OriginalListPrice double, DaysOnMarket double, "
          "BedroomsTotal double, BathroomsTotalInteger double, ListingContractDate string, "
          "PurchaseContractDate string, CloseDate string, Latitude double, Longitude double")


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_invalid_value_flags(spark):
    rows = [("0", "1500", 1.0, 1.0, 0.0, 0.0, 0.0, None, None, None, 34.0, -118.0),
            ("TBD", "0", 1.0, 1.0, -1.0, -1.0, -1.0, None, None, None, 34.0, -118.0),
            (None, None, None, None, None, None, None, None, None, None, None, None)]
    out = cleaning.clean(_frame(spark, rows)).collect()
    assert [(r.invalid_close_price_flag, r.invalid_living_area_flag, r.invalid_dom_flag, r.invalid_beds_flag,
             r.invalid_baths_flag) for r in out] == [(True, False, False, False, False),
                                                     (False, True, True, True, True),
                                                     (False, False, False, False, False)]


def test_date_order_and_geo_flags(spark):
    rows = [(None, None, None, None, None, None, None, "1/1/2024", "1/1/2024", "1/1/2024", 0.0, 0.0),
            (None, None, None, None, None, None, None, "1/3/2024", "1/2/2024", "1/1/2024", 32.5, -124.0),
            (None, None, None, None, None, None, None, "2024-01-01", None, "1/5/2024", None, 118.0),
            (None, None, None, None, None, None, None, "1/2/2024", "1/1/2024", None, float("nan"), -120.0)]
    df = cleaning.quality_flags(cleaning.clean(_frame(spark, rows)))
    got = [(r.listing_after_close_flag, r.purchase_after_close_flag, r.negative_timeline_flag,
            r.missing_coords_flag, r.zero_coords_flag, r.invalid_longitude_flag, r.out_of_state_flag)
           for r in df.collect()]
    assert got == [(False, False, False, False, True, False, True),
                   (True, True, True, False, False, False, False),
                   (False, False, False, True, False, True, True),
                   (False, False, True, True, False, False, True)]


def test_features_ratios_and_durations(spark):
    rows = [("500000", "1000", 1.0, 0.0, 5.0, 1.0, 1.0, "1/1/2024", "1/11/2024", "2024-02-01T00:00:00", 34.0, -118.0),
            ("500000", "-1", 1.0, -1.0, 5.0, 1.0, 1.0, "1/11/2024", "1/1/2024", "1/1/2024", 34.0, -118.0)]
    out = engineer_features(cleaning.quality_flags(cleaning.clean(_frame(spark, rows)))).collect()
    a, b = out
    assert a.invalid_original_list_price_flag and a.price_ratio is None and a.price_per_sqft == 500.0
    assert (a.listing_to_contract_days, a.contract_to_close_days, a.YrMo) == (10, 21, "202402")
    assert not b.invalid_original_list_price_flag and b.price_ratio == -500000.0 and b.price_per_sqft is None
    assert b.invalid_listing_to_contract_flag and not b.invalid_contract_to_close_flag
    assert a.CloseDate == dt.datetime(2024, 2, 1)


def test_repeated_headers_dropped(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "ListPrice double, `ListPrice.1` double, ListPrice_1 double, "
                                                       "Other_1 double")
    assert cleaning.drop_repeated_headers(df).columns == ["ListPrice", "Other_1"]


def test_cleaning_conserves_rows_on_the_landed_tables(spark):
    from homestat.plans.common import combined, flagged
    from tests.conftest import data_dir
    for feed in ("Sold", "Listing"):
        base = data_dir("odd")
        assert flagged(spark, base, feed).count() == combined(spark, base, feed).count()


def test_filter_valid_and_nonconforming(spark):
    df = spark.createDataFrame([(1.0, 0.7, "Residential"), (0.0, 1.0, "Land"), (-1.0, 1.4, None), (None, 0.9, "residential")],
                               "price double, ratio double, PropertyType string")
    kept = cleaning.filter_valid(df, {"price": "non_negative", "ratio": (0.7, 1.3)}).collect()
    assert [r.price for r in kept] == [1.0, 0.0]
    odd = cleaning.nonconforming_rows(df, "PropertyType", "Residential").collect()
    assert [r.PropertyType for r in odd] == ["Land", None, "residential"]

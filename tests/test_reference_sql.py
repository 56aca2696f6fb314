"""Every job with a reference SQL statement returns the same rows as DuckDB on the landed tables."""

from __future__ import annotations

import pytest

from homestat.plans import comparables, dynamics, features, ingest, market, quality, rates, relisting, sales, status_log
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {
    "sold_monthly_ingest": (ingest.sold_monthly_ingest, ingest.SOLD_MONTHLY_INGEST_SQL),
    "listings_monthly_ingest": (ingest.listings_monthly_ingest, ingest.LISTINGS_MONTHLY_INGEST_SQL),
    "monthly_load_audit": (ingest.monthly_load_audit, ingest.MONTHLY_LOAD_AUDIT_SQL),
    "property_type_counts": (ingest.property_type_counts, ingest.PROPERTY_TYPE_COUNTS_SQL),
    "residential_conformance": (ingest.residential_conformance, ingest.RESIDENTIAL_CONFORMANCE_SQL),
    "listings_status_counts": (ingest.listings_status_counts, ingest.LISTINGS_STATUS_COUNTS_SQL),
    "row_count_audit": (ingest.row_count_audit, ingest.ROW_COUNT_AUDIT_SQL),
    "comparable_sales": (comparables.comparable_sales, comparables.COMPARABLE_SALES_SQL),
    "listings_current_state_upsert": (ingest.listings_current_state_upsert, ingest.LISTINGS_CURRENT_STATE_SQL),
    "sold_cleaning": (quality.sold_cleaning, quality.SOLD_CLEANING_SQL),
    "listings_cleaning": (quality.listings_cleaning, quality.LISTINGS_CLEANING_SQL),
    "sold_quality_flags": (quality.sold_quality_flags, quality.SOLD_QUALITY_FLAGS_SQL),
    "listings_quality_flags": (quality.listings_quality_flags, quality.LISTINGS_QUALITY_FLAGS_SQL),
    "date_coercion_audit": (quality.date_coercion_audit, quality.DATE_COERCION_AUDIT_SQL),
    "numeric_coercion_audit": (quality.numeric_coercion_audit, quality.NUMERIC_COERCION_AUDIT_SQL),
    "constant_empty_columns": (quality.constant_empty_columns, quality.CONSTANT_EMPTY_COLUMNS_SQL),
    "overlap_column_groups": (quality.overlap_column_groups, quality.OVERLAP_COLUMN_GROUPS_SQL),
    "missing_value_report": (quality.missing_value_report, quality.MISSING_VALUE_REPORT_SQL),
    "top_missing_columns": (quality.top_missing_columns, quality.TOP_MISSING_COLUMNS_SQL),
    "schema_profile": (quality.schema_profile, quality.SCHEMA_PROFILE_SQL),
    "quality_flag_summary": (quality.quality_flag_summary, quality.QUALITY_FLAG_SUMMARY_SQL),
    "geo_quality_summary": (quality.geo_quality_summary, quality.GEO_QUALITY_SUMMARY_SQL),
    "date_range_report": (quality.date_range_report, quality.DATE_RANGE_REPORT_SQL),
    "inverted_date_count": (quality.inverted_date_count, quality.INVERTED_DATE_COUNT_SQL),
    "price_center": (market.price_center, market.PRICE_CENTER_SQL),
    "days_on_market_stats": (market.days_on_market_stats, market.DAYS_ON_MARKET_STATS_SQL),
    "sale_to_list_stats": (market.sale_to_list_stats, market.SALE_TO_LIST_STATS_SQL),
    "listing_price_change_stats": (market.listing_price_change_stats, market.LISTING_PRICE_CHANGE_STATS_SQL),
    "county_price_stats": (market.county_price_stats, market.COUNTY_PRICE_STATS_SQL),
    "top_counties_by_median_price": (market.top_counties_by_median_price, market.TOP_COUNTIES_SQL),
    "bottom_counties_by_median_price": (market.bottom_counties_by_median_price, market.BOTTOM_COUNTIES_SQL),
    "sold_market_answers": (market.sold_market_answers, market.SOLD_MARKET_ANSWERS_SQL),
    "listings_market_answers": (market.listings_market_answers, market.LISTINGS_MARKET_ANSWERS_SQL),
    "numeric_summary": (market.numeric_summary, market.NUMERIC_SUMMARY_SQL),
    "key_field_histograms": (market.key_field_histograms, market.KEY_FIELD_HISTOGRAMS_SQL),
    "days_on_market_histogram": (market.days_on_market_histogram, market.DAYS_ON_MARKET_HISTOGRAM_SQL),
    "sale_to_list_histogram": (market.sale_to_list_histogram, market.SALE_TO_LIST_HISTOGRAM_SQL),
    "price_change_histogram": (market.price_change_histogram, market.PRICE_CHANGE_HISTOGRAM_SQL),
    "key_field_boxplot_stats": (market.key_field_boxplot_stats, market.KEY_FIELD_BOXPLOT_STATS_SQL),
    "year_built_counts": (market.year_built_counts, market.YEAR_BUILT_COUNTS_SQL),
    "sold_feature_engineering": (features.sold_feature_engineering, features.SOLD_FEATURE_ENGINEERING_SQL),
    "feature_summary": (features.feature_summary, features.FEATURE_SUMMARY_SQL),
    "engineered_flag_summary": (features.engineered_flag_summary, features.ENGINEERED_FLAG_SUMMARY_SQL),
    "close_month_counts": (features.close_month_counts, features.CLOSE_MONTH_COUNTS_SQL),
    "segment_summary_by_property_type": (features.segment_summary_by_property_type,
                                         features.SEGMENT_BY_PROPERTY_TYPE_SQL),
    "segment_summary_top_counties": (features.segment_summary_top_counties, features.SEGMENT_TOP_COUNTIES_SQL),
    "district_type_counts": (features.district_type_counts, features.DISTRICT_TYPE_COUNTS_SQL),
    "unified_district_layer": (features.unified_district_layer, features.UNIFIED_DISTRICT_LAYER_SQL),
    "district_point_matches": (features.district_point_matches, features.DISTRICT_POINT_MATCHES_SQL),
    "sold_district_assignment": (features.sold_district_assignment, features.SOLD_DISTRICT_ASSIGNMENT_SQL),
    "spatial_match_report": (features.spatial_match_report, features.SPATIAL_MATCH_REPORT_SQL),
    "weekly_rate_to_monthly": (rates.weekly_rate_to_monthly, rates.WEEKLY_RATE_TO_MONTHLY_SQL),
    "rate_series_extent": (rates.rate_series_extent, rates.RATE_SERIES_EXTENT_SQL),
    "latest_rate_months": (rates.latest_rate_months, rates.LATEST_RATE_MONTHS_SQL),
    "sold_rate_enrichment": (rates.sold_rate_enrichment, rates.SOLD_RATE_ENRICHMENT_SQL),
    "listings_rate_enrichment": (rates.listings_rate_enrichment, rates.LISTINGS_RATE_ENRICHMENT_SQL),
    "rate_join_coverage": (rates.rate_join_coverage, rates.RATE_JOIN_COVERAGE_SQL),
    "unmatched_rate_months": (rates.unmatched_rate_months, rates.UNMATCHED_RATE_MONTHS_SQL),
    "monthly_price_rate_trend": (rates.monthly_price_rate_trend, rates.MONTHLY_PRICE_RATE_TREND_SQL),
    "district_segment_summary": (features.district_segment_summary, features.DISTRICT_SEGMENT_SUMMARY_SQL),
    "monthly_inventory": (dynamics.monthly_inventory, dynamics.MONTHLY_INVENTORY_SQL),
    "listing_days_to_contract": (dynamics.listing_days_to_contract, dynamics.LISTING_DAYS_TO_CONTRACT_SQL),
    "listing_price_cuts": (dynamics.listing_price_cuts, dynamics.LISTING_PRICE_CUTS_SQL),
    "listing_outcomes": (dynamics.listing_outcomes, dynamics.LISTING_OUTCOMES_SQL),
    "agent_market_share": (sales.agent_market_share, sales.AGENT_MARKET_SHARE_SQL),
    "sold_listing_reconciliation": (sales.sold_listing_reconciliation, sales.SOLD_LISTING_RECONCILIATION_SQL),
    "listing_relist_detection": (relisting.listing_relist_detection, relisting.LISTING_RELIST_DETECTION_SQL),
    "listing_month_end_status": (status_log.listing_month_end_status, status_log.LISTING_MONTH_END_STATUS_SQL),
    "time_to_sale_survival": (status_log.time_to_sale_survival, status_log.TIME_TO_SALE_SURVIVAL_SQL),
}
# Converted Web Mercator polygons are only equal to within rounding, so points on their
# edges may fall either way; these jobs are compared with a looser float tolerance.
LOOSE = {"unified_district_layer": 1e-7}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    base = data_dir(scale)
    expected = duck(base).execute(sql).fetchdf()
    got = job(spark, base).toPandas()
    assert_same_rows(got, expected, rel=LOOSE.get(name, 1e-9))

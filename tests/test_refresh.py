"""Full refresh jobs write every table and report and conserve rows at every stage."""

from __future__ import annotations

import os

from homestat.plans import quality, rates, refresh
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


def _written(path: str) -> bool:
    return os.path.isdir(path) and any(name.endswith((".parquet", ".csv")) for name in os.listdir(path))


def test_sold_full_refresh(spark, tmp_dir):
    base = data_dir("sf0.01")
    out = f"{tmp_dir}/sold"
    got = refresh.sold_full_refresh(spark, base, out_dir=out)
    for name in ("combined", "monthly_rates", "enriched", "cleaned", "flagged", "engineered", "summary_property_type", "summary_top_counties",
                 "sample", "rate_coverage", "spatial_matches", "row_count_audit"):
        assert _written(f"{out}/{name}"), name
    columns = [set(spark.read.parquet(f"{out}/{name}").columns) for name in ("combined", "enriched", "cleaned", "flagged", "engineered")]
    assert all(before < after for before, after in zip(columns, columns[1:]))
    audit = spark.read.option("header", True).csv(f"{out}/row_count_audit").collect()
    assert all(r.conserved == "true" for r in audit if r.stage != "residential_filter")
    assert_same_rows(got.toPandas(), duck(base).execute(refresh.SOLD_FULL_REFRESH_SQL).fetchdf())


def test_listings_full_refresh(spark, tmp_dir):
    base = data_dir("odd")
    out = f"{tmp_dir}/listings"
    got = refresh.listings_full_refresh(spark, base, out_dir=out)
    for name in ("combined", "monthly_rates", "enriched", "cleaned", "flagged", "rate_coverage", "row_count_audit"):
        assert _written(f"{out}/{name}"), name
    assert_same_rows(got.toPandas(), duck(base).execute(refresh.LISTINGS_FULL_REFRESH_SQL).fetchdf())


def filled_values(spark, table) -> dict:
    """The report beside a written table: (rows, values before, values after) of each column."""
    report = f"{os.path.dirname(os.path.dirname(table.inputFiles()[0]))}/filled_values"
    return {r["column"]: (int(r["rows"]), r["before"] and int(r["before"]), int(r["after"])) for r in spark.read.option("header", True).csv(report).collect()}


def test_cleaning_and_enrichment_report_lost_and_missing_values(spark):
    base = data_dir("odd")
    table = quality.sold_cleaning(spark, base)
    report = filled_values(spark, table)
    lost = {r["column_name"]: r for r in quality.numeric_coercion_audit(spark, base).where("feed = 'Sold'").collect()}
    rows = table.count()
    assert all(report[c] == (rows, audit["raw_non_null"], audit["raw_non_null"] - audit["newly_null"]) for c, audit in lost.items())
    assert len(lost) == 9 and lost["ClosePrice"]["newly_null"] > 0
    assert report["CloseDate"][1] > report["CloseDate"][2] == table.where("CloseDate is not null").count()
    enriched = rates.sold_rate_enrichment(spark, base)
    assert filled_values(spark, enriched) == {"rate_30yr_fixed": (rows, None, enriched.where("rate_30yr_fixed is not null").count())}

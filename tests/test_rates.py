"""Weekly rates to calendar months and the month equi-join."""

from __future__ import annotations

from homestat.operators import enrichment


def test_gap_month_is_kept_with_null(spark):
    raw = spark.createDataFrame([("2024-01-04", "6.50"), ("2024-01-11", "6.70"), ("2024-03-07", "."),
                                 ("2024-03-14", "7.00"), ("bad", "7.5"), ("2024-03-21", "")],
                                "observation_date string, MORTGAGE30US string")
    clean = enrichment.clean_rate_series(raw)
    monthly = [tuple(r) for r in enrichment.resample_monthly(clean).collect()]
    assert monthly == [("2024-01", 6.6), ("2024-02", None), ("2024-03", 7.0)]
    extent = enrichment.series_extent(clean).collect()[0]
    assert extent.observations == 3 and extent.min_rate == 6.5 and extent.max_rate == 7.0


def test_enrichment_keeps_rows_and_nulls_unmatched(spark):
    monthly = spark.createDataFrame([("2024-01", 6.6), ("2024-02", None)], "year_month string, rate_30yr_fixed double")
    facts = spark.createDataFrame([("1/5/2024",), ("2024-01-31",), ("2/2/2024",), ("junk",), (None,), ("5/1/2024",),
                                   ("1/5/2024",)], "CloseDate string")
    out = enrichment.enrich_monthly_rate(facts, "CloseDate", monthly).collect()
    assert [(r.CloseDate, r.year_month, r.rate_30yr_fixed) for r in out] == [
        ("1/5/2024", "2024-01", 6.6), ("2024-01-31", "2024-01", 6.6), ("2/2/2024", "2024-02", None),
        ("junk", None, None), (None, None, None), ("5/1/2024", "2024-05", None), ("1/5/2024", "2024-01", 6.6)]
    unmatched = [tuple(r) for r in enrichment.unmatched_months(enrichment.enrich_monthly_rate(
        facts, "CloseDate", monthly), "Sold").collect()]
    assert unmatched == [("Sold", 1, "2024-02", 1), ("Sold", 2, "2024-05", 1), ("Sold", 3, None, 2)] or \
        unmatched == [("Sold", 1, None, 2), ("Sold", 2, "2024-02", 1), ("Sold", 3, "2024-05", 1)]

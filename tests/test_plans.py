"""Physical plans: facts are filtered at the scan, small sides are broadcast, no Python and
no nested-loop joins over fact rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from homestat.plans import features, ingest, market, rates
from homestat.plans.common import ConservationError, combined, engineered_with_district, flagged, written
from homestat.streaming import latest_snapshots
from tests.conftest import data_dir

BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_ingest_prunes_columns_and_pushes_the_category_filter(spark):
    text = plan(combined(spark, data_dir("sf0.01"), "Sold").select("ListingKey"))
    assert "EqualTo(PropertyType,Residential)" in text
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line and "ListingKey" in line]
    assert read_schemas and all("PublicRemarks" not in line for line in read_schemas)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_district_assignment_broadcasts_the_grid_index(spark):
    text = plan(engineered_with_district(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text
    assert not any(b in text for b in BAD)


def test_rate_enrichment_is_a_broadcast_equi_join(spark):
    text = plan(rates.enriched(spark, data_dir("sf0.01"), "Sold"))
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    assert not any(b in text for b in BAD)


def test_reports_stay_in_the_jvm(spark):
    base = data_dir("sf0.01")
    for df in (market.numeric_summary(spark, base), market.key_field_histograms(spark, base),
               ingest.row_count_audit(spark, base), latest_snapshots(combined(spark, base, "Listing")),
               features.segment_summary_top_counties(spark, base)):
        text = plan(df)
        assert not any(b in text for b in BAD), text


def test_sample_is_repeatable_and_prefers_matched_rows(spark):
    base = data_dir("sf0.01")
    first = [tuple(r) for r in features.sold_representative_sample(spark, base).collect()]
    again = [tuple(r) for r in features.sold_representative_sample(spark, base).collect()]
    assert len(first) == 15 and sorted(first, key=repr) == sorted(again, key=repr)
    assert all(r[9] is not None for r in first)


def test_bottom_counties_rank_last_row_tenth(spark):
    rows = market.bottom_counties_by_median_price(spark, data_dir("sf0.01")).collect()
    stats = market.county_price_stats(spark, data_dir("sf0.01")).collect()
    for feed in ("Sold", "Listing"):
        tail = [r.CountyOrParish for r in stats if r.feed == feed][-10:]
        assert [r.CountyOrParish for r in rows if r.feed == feed] == tail
        assert [r["rank"] for r in rows if r.feed == feed] == list(range(1, len(tail) + 1))


def test_row_level_jobs_do_not_shuffle_fact_rows(spark):
    base = data_dir("sf0.01")
    for df in (flagged(spark, base, "Listing"), combined(spark, base, "Sold"), rates.enriched(spark, base, "Listing")):
        exchanges = [line for line in plan(df, "simple").splitlines() if "Exchange hashpartitioning" in line]
        if "rate_30yr_fixed" not in df.columns:
            assert exchanges == [], exchanges
        else:
            # Only the weekly rate series is aggregated by month before its broadcast.
            assert exchanges and all("_cx" not in line for line in exchanges)
    # Feature engineering shuffles only the polygon side, keyed by grid cell.
    text = plan(engineered_with_district(spark, base), "simple")
    keys = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and all("_cx" in line and "_cy" in line for line in keys), keys


def test_a_written_stage_may_not_lose_rows(spark):
    rows = spark.range(5)
    assert written(rows, lambda df: df.selectExpr("id", "id * 2 AS twice"), "kept").count() == 5
    with pytest.raises(ConservationError):
        written(rows, lambda df: df.where("id > 1"), "lost")

"""Month-end states and times to sale, worked out by hand for a few made-up listings."""

from __future__ import annotations

from datetime import datetime

import pytest

from homestat.plans.status_log import listing_month_end_status, time_to_sale_survival

LOG = ("HistoryKey long, ListingKey string, PropertyType string, CountyOrParish string, MlsStatus string, "
       "StatusChangeTimestamp timestamp_ntz, ListPrice double")


def written_log(spark, folder, changes):
    rows = [(i, key, kind, "Elm", status, datetime.fromisoformat(at), price) for i, (key, kind, status, at, price) in enumerate(changes)]
    spark.createDataFrame(rows, LOG).write.parquet(f"{folder}/mls_status_history.parquet")
    return folder


def test_every_month_has_the_last_state_before_it_ends(spark, tmp_dir):
    base = written_log(spark, tmp_dir, [
        ("a", "Residential", "Active", "2025-11-30T23:59:59", 500.0),
        ("a", "Residential", "Pending", "2026-02-01T00:00:00", None),
        ("a", "Residential", "Closed", "2026-02-01T00:00:00", 490.0),  # same moment, later key
        ("a", "Residential", None, "2026-02-20T00:00:00", 1.0),
        ("a", "Residential", "Active", "2026-04-02T00:00:00", 700.0),  # after the last completed month
        ("b", "Land", "Active", "2026-04-05T00:00:00", 10.0)])
    found = listing_month_end_status(spark, base, "2026-04-20").orderBy("year_month").collect()
    assert [tuple(r)[:4] for r in found] == [
        ("a", "2025-11", "Active", 500.0), ("a", "2025-12", "Active", 500.0), ("a", "2026-01", "Active", 500.0),
        ("a", "2026-02", "Closed", 490.0), ("a", "2026-03", "Closed", 490.0)]
    assert found[-1]["changed_at"] == datetime(2026, 2, 1)


def test_unsold_homes_count_until_they_leave_the_market(spark, tmp_dir):
    start = "2026-01-01T12:00:00"
    base = written_log(spark, tmp_dir, [
        ("sold10", "Residential", "Active", start, 1.0), ("sold10", "Residential", "Closed", "2026-01-11T12:00:00", 1.0),
        ("sold30", "Residential", "Active", start, 1.0), ("sold30", "Residential", "Withdrawn", "2026-01-05T12:00:00", 1.0),
        ("sold30", "Residential", "Closed", "2026-02-01T11:59:59", 1.0),
        ("left20", "Residential", "Active", start, 1.0), ("left20", "Residential", "Withdrawn", "2026-01-03T12:00:00", 1.0),
        ("left20", "Residential", "Active", "2026-01-04T12:00:00", 1.0), ("left20", "Residential", "Withdrawn", "2026-01-21T12:00:00", 1.0),
        ("left20", "Residential", "Expired", "2026-03-01T12:00:00", 1.0),
        ("open", "Residential", "Active", start, 1.0), ("open", "Residential", "Closed", "2026-06-01T00:00:00", 1.0),  # not known yet
        ("never", "Residential", "Coming Soon", start, 1.0), ("never", "Residential", "Closed", "2026-01-02T12:00:00", 1.0),
        ("land", "Land", "Active", start, 1.0), ("land", "Land", "Closed", "2026-01-02T12:00:00", 1.0)])
    found = [tuple(r) for r in time_to_sale_survival(spark, base, "2026-05-01").orderBy("day").collect()]
    assert [r[:4] for r in found] == [("Elm", 10, 4, 1), ("Elm", 30, 2, 1)]
    assert [r[4] for r in found] == pytest.approx([0.75, 0.375])

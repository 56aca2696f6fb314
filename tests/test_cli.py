"""The command line exposes every job."""

from __future__ import annotations

from homestat.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    names = set(jobs())
    for job in ("sold_cleaning", "county_price_stats", "sold_full_refresh", "district_point_matches",
                "weekly_rate_to_monthly", "monthly_inventory", "listings_current_state_upsert"):
        assert job in names
    assert main(["list"]) == 0
    assert "numeric_summary" in capsys.readouterr().out

"""Rolling county quartiles against the ranks of all prices."""

from __future__ import annotations

import random

from homestat.plans.common import CLEANED_SOLD_SQL
from homestat.plans.rolling import add_price_summaries, rolling_county_price_quantiles, rolling_price_quartiles
from tests.conftest import data_dir, duck

# Every price of every county's past twelve months.
WINDOW_PRICES_SQL = f"""WITH m AS (SELECT range AS m FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH))
SELECT CountyOrParish, strftime(m, '%Y-%m') AS year_month, list(ClosePrice ORDER BY ClosePrice) AS prices
FROM ({CLEANED_SOLD_SQL}) JOIN m ON CloseDate < m + INTERVAL 1 MONTH AND CloseDate >= m - INTERVAL 11 MONTH
WHERE CountyOrParish IS NOT NULL AND ClosePrice IS NOT NULL GROUP BY ALL"""


def assert_ranks(found, prices):
    """Each quartile stands within 1 % of its rank, or within one place."""
    for p, value in zip((0.25, 0.5, 0.75), found):
        places = [i + 1 for i, price in enumerate(prices) if price == value]
        assert places and min(abs(i - p * len(prices)) for i in places) <= max(1, 0.01 * len(prices))


def test_exports_added_in_any_order(spark, tmp_dir):
    base = data_dir("sf0.01")
    wanted = {(county, month): prices for county, month, prices in duck(base).execute(WINDOW_PRICES_SQL).fetchall()}
    months = [f"{year}-{month:02d}" for year in (2024, 2025, 2026) for month in range(1, 13)]
    random.Random(1).shuffle(months)
    for part in (months[:20], months[20:], months[:5]):
        found = rolling_county_price_quantiles(spark, base, summaries_dir=f"{tmp_dir}/summaries", months=part)
    rows = found.collect()
    assert {(r[0], r[1]): r[2] for r in rows} == {key: len(prices) for key, prices in wanted.items()}
    for row in rows:
        assert_ranks(row[3:], wanted[row[0], row[1]])


def test_large_groups_stay_within_the_rank_bound(spark, tmp_dir):
    sales = spark.range(300_000).selectExpr("concat('CRMLSSold20240', id % 9 + 1, '.csv') AS source_file", "'Big' AS CountyOrParish",
                                            "cast(pmod(xxhash64(id), 100003) AS double) AS ClosePrice", "timestamp_ntz'2024-03-05' AS CloseDate")
    add_price_summaries(sales, f"{tmp_dir}/summaries")
    row = rolling_price_quartiles(spark.read.parquet(f"{tmp_dir}/summaries"), "2024-03", "2024-03").first()
    assert row["transactions"] == 300_000
    assert_ranks(row[3:], sorted(r["ClosePrice"] for r in sales.select("ClosePrice").collect()))

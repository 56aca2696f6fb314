"""Comparable sales against every pair, with all sales of one crowded place and made-up ones around it."""

from __future__ import annotations

import math
import random

from homestat.plans.comparables import comparable_pairs

HOME = "ListingKey string, LivingArea double, Latitude double, Longitude double"


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, home[2:4])) for home in (a, b))
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
    return 6371 * math.acos(min(1.0, cosine))


def test_pairs_equal_those_of_all_against_all(spark):
    rng = random.Random(6)
    home = lambda key, spread: (key, float(rng.randrange(500, 3000)), 41.9 - rng.random() * spread, -120 + rng.random() * spread)
    subjects = [home(f"k{i}", 0.5) for i in range(60)]
    sales = [(*home(f"k{i}", 0.5), float(i)) for i in range(300)] + [(*home(f"c{i}", 0.001), float(i)) for i in range(500)]  # a crowded cell
    wanted = sorted((a[0], b[4] / b[1]) for a in subjects for b in sales
                    if a[0] != b[0] and 5 * abs(a[1] - b[1]) <= a[1] and kilometres(a, b) <= 15)
    for share in (10_000, 20):
        found = comparable_pairs(spark.createDataFrame(subjects, HOME), spark.createDataFrame(sales, HOME + ", ClosePrice double"), share=share)
        assert sorted(map(tuple, found.collect())) == wanted
    assert len(wanted) > 1000


def test_subjects_are_dealt_out_by_cell(spark):
    """A subject stands in 27 cells, so even a small table of them is not sent whole to every task."""
    subjects = spark.createDataFrame([("a", 900.0, 34.0, -118.0)], HOME)
    sales = spark.createDataFrame([("b", 900.0, 34.0, -118.0, 9e5)], HOME + ", ClosePrice double")
    found = comparable_pairs(subjects, sales)
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "c0" in line]
    assert sum("SortMergeJoin" in line for line in joins) >= 2
    assert found.count() == 1

"""Sales and listings of made-up homes, whose true pairs the test knows."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

from homestat.plans.matching import COLUMNS, matched_homes

HOME = ("ListingKey string, UnparsedAddress string, PostalCode string, Latitude double, Longitude double, LivingArea double, "
        "YearBuilt double, BedroomsTotal double, OriginalListPrice double, ListingContractDate date, CloseDate date, ClosePrice double")


def homes(rng: random.Random) -> list[dict]:
    """Closings in one tower, where place, ZIP code and year are the same for all, and of houses, some sold twice."""
    closings = []
    for i in range(400):
        tower = i < 200
        home = dict(UnparsedAddress=f"{1 if tower else i} High St #{i}, Elm, CA 90001", PostalCode="90001", Latitude=34.0 if tower else 34 + i / 1000,
                    Longitude=-118.0, LivingArea=500.0 + 7 * i, YearBuilt=1990.0, BedroomsTotal=float(i % 4))
        for sale in range(2 if i % 10 == 0 else 1):
            listed = date(2024 + sale, 1, 1) + timedelta(rng.randrange(200))
            price = 1000.0 * rng.randrange(300, 900)
            closings.append(home | dict(OriginalListPrice=price, ListingContractDate=listed, CloseDate=listed + timedelta(rng.randrange(20, 90)),
                                        ClosePrice=price + 100 * rng.randrange(-90, 90)))
    return closings


def exported(rng: random.Random, closings: list[dict], prefix: str) -> list[tuple]:
    """The closings as one feed tells them: some values missing or different, units left out."""
    rows = []
    for i, closing in enumerate(closings):
        row = closing | {c: None for c in rng.sample(COLUMNS, 2)}
        if rng.random() < 0.2 and row["UnparsedAddress"]:
            row["UnparsedAddress"] = row["UnparsedAddress"].split(" #")[0].upper() + " , Elm"
        if rng.random() < 0.1 and row["ClosePrice"]:
            row["ClosePrice"] += 1000
        rows.append((f"{prefix}{i}", *(row[c] for c in COLUMNS)))
    return rows


def test_homes_find_their_own_listing(spark):
    rng = random.Random(3)
    closings = homes(rng)
    sales = exported(rng, closings[:-30], "s")
    listings = exported(rng, closings, "l")[20:]
    found = matched_homes(spark.createDataFrame(sales, HOME), spark.createDataFrame(listings, HOME)).collect()
    right = sum(r["sold_key"][1:] == r["listing_key"][1:] for r in found)
    assert right >= 0.98 * len(found) and right >= 0.95 * (len(closings) - 50)
    assert len({r["sold_key"] for r in found}) == len({r["listing_key"] for r in found}) == len(found)

    renamed = [(f"x{len(listings) - i}", *row[1:]) for i, row in enumerate(listings)]
    old = {f"x{len(listings) - i}": row[0] for i, row in enumerate(listings)}
    again = matched_homes(spark.createDataFrame(sales, HOME), spark.createDataFrame(renamed, HOME)).collect()
    assert {(r["sold_key"], old[r["listing_key"]]) for r in again} == {tuple(r) for r in found}


def test_equal_candidates_and_empty_rows_are_left_alone(spark):
    home = ("1 High St, Elm", "90001", 34.0, -118.0, 900.0, 1990.0, 2.0, 5e5, date(2025, 1, 1), date(2025, 2, 1), 5e5)
    nothing = (None,) * len(home)
    sales = spark.createDataFrame([("s", *home), ("none", *nothing)], HOME)
    assert matched_homes(sales, spark.createDataFrame([("a", *home), ("b", *home), ("none", *nothing)], HOME)).count() == 0
    assert [tuple(r) for r in matched_homes(sales, spark.createDataFrame([("a", *home)], HOME)).collect()] == [("s", "a")]
    assert matched_homes(sales, spark.createDataFrame([], HOME)).count() == 0


def test_homes_meet_as_bare_numbers(spark):
    """Every home stands in many groups, so neither its traits nor whole tables are moved for finding candidates."""
    closings = homes(random.Random(3))
    sales, listings = (spark.createDataFrame(exported(random.Random(4), closings, prefix), HOME) for prefix in "sl")
    plan = matched_homes(sales, listings)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, \(hash#\d+L = hash#\d+L\), rightHint=\(strategy=merge\)\n.*- Project \[home#\d+L AS sale#\d+L, hash#\d+L\]\n", plan)

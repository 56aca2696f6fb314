"""Point-in-polygon assignment: interiors, boundaries, holes, overlaps, multipolygons, CRS."""

from __future__ import annotations

import math

import numpy as np
import pytest

from homestat.operators import spatial

POLY_SCHEMA = ("feature_id bigint, DistrictName string, DistrictType string, geometry_type string, "
               "coordinates array<array<array<array<double>>>>, layer string, crs string")


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _districts(spark):
    rows = [
        # A square with a square hole.
        (1, "Holey", "Unified", "Polygon", [[_square(0, 0, 4, 4), _square(1, 1, 2, 2)]], "t", None),
        # Overlaps the right half of district 1.
        (2, "Overlap", "Unified", "Polygon", [[_square(3, 0, 6, 4)]], "t", "EPSG:4326"),
        # Two separate parts.
        (3, "TwoParts", "Unified", "MultiPolygon", [[_square(10, 10, 11, 11)], [_square(12, 10, 13, 11)]], "t", None),
        # Not a unified district.
        (4, "Elem", "Elementary", "Polygon", [[_square(20, 20, 21, 21)]], "t", None),
        # A diamond.
        # Two holes that overlap, and a part that lies in a hole of another part.
        (6, "Holes", "Unified", "MultiPolygon", [[_square(40, 0, 50, 4), _square(41, 1, 44, 3), _square(43, 2, 46, 3.5)],
                                                 [_square(41.5, 1.5, 42, 2)]], "t", None),
        (5, "Diamond", "Unified", "Polygon", [[[[30.0, 0.0], [31.0, 1.0], [30.0, 2.0], [29.0, 1.0], [30.0, 0.0]]]], "t", None),
    ]
    return spark.createDataFrame(rows, POLY_SCHEMA)


def _points(spark, pts):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "id int, Longitude double, Latitude double")


CASES = [((0.5, 0.5), "Holey"), ((1.5, 1.5), None), ((1.0, 1.5), None), ((0.0, 2.0), None), ((4.0, 2.0), "Overlap"),
         ((3.5, 2.0), "Holey"), ((5.0, 2.0), "Overlap"), ((10.5, 10.5), "TwoParts"), ((12.5, 10.5), "TwoParts"),
         ((11.5, 10.5), None), ((20.5, 20.5), None), ((30.0, 1.0), "Diamond"), ((30.5, 0.5), None),
         ((30.5, 1.0), "Diamond"), ((43.5, 2.5), None), ((42.5, 2.5), None), ((45.5, 3.25), None),
         ((46.5, 3.25), "Holes"), ((41.75, 1.75), "Holes"), ((40.5, 2.0), "Holes"), ((43.5, 2.0), None), ((None, 1.0), None), ((6.0, 4.0), None), ((2.0, 0.0), None)]


@pytest.mark.parametrize("cell", [0.25, 1.0, 3.0])
def test_assignment_cases(spark, cell):
    index = spatial.polygon_index(spatial.unified_districts(_districts(spark)), cell)
    pts = _points(spark, [p for p, _ in CASES])
    out = {r.id: r.DistrictName for r in spatial.assign_district(pts, index, cell=cell).collect()}
    assert [out[i] for i in range(len(CASES))] == [name for _, name in CASES]


def test_matches_list_every_containing_district(spark):
    index = spatial.polygon_index(spatial.unified_districts(_districts(spark)))
    pts = _points(spark, [(3.5, 2.0), (3.5, 2.0), (0.5, 0.5)])
    got = sorted((r.Longitude, r.Latitude, r.feature_id) for r in spatial.point_matches(pts, index).collect())
    assert got == [(0.5, 0.5, 1), (3.5, 2.0, 1), (3.5, 2.0, 2)]


def test_assignment_keeps_every_row(spark):
    index = spatial.polygon_index(spatial.unified_districts(_districts(spark)))
    pts = _points(spark, [(0.5, 0.5)] * 5 + [(None, None)] * 3 + [(100.0, 100.0)])
    assert spatial.assign_district(pts, index).count() == 9


def _inside(ring, x, y):
    """Whether a point lies strictly inside a ring; None on its edge."""
    crossings, n = 0, len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        lhs, rhs = (x - x1) * (y2 - y1), (x2 - x1) * (y - y1)
        if min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2) and lhs == rhs:
            return None
        if (y1 > y) != (y2 > y) and ((lhs < rhs) if y2 > y1 else (lhs > rhs)):
            crossings += 1
    return crossings % 2 == 1


def _brute(poly_parts, x, y):
    return any(_inside(part[0], x, y) and all(_inside(hole, x, y) is False for hole in part[1:]) for part in poly_parts)


def test_random_points_match_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = [(float(x), float(y)) for x, y in zip(rng.integers(-8, 60, 400) / 8, rng.integers(-8, 40, 400) / 8)]
    rows = _districts(spark).where("DistrictType = 'Unified'").orderBy("feature_id").collect()
    index = spatial.polygon_index(spatial.unified_districts(_districts(spark)), 0.5)
    got = {r.id: r.DistrictName for r in spatial.assign_district(_points(spark, pts), index, cell=0.5).collect()}
    for i, (x, y) in enumerate(pts):
        want = next((r.DistrictName for r in rows if _brute(r.coordinates, x, y)), None)
        assert got[i] == want, (x, y)


def test_web_mercator_is_converted(spark):
    r = spatial.WEB_MERCATOR_RADIUS
    x, y = math.radians(-118.0) * r, math.log(math.tan(math.pi / 4 + math.radians(34.0) / 2)) * r
    df = spark.createDataFrame([(1, "M", "Unified", "Polygon", [[[[x, y]]]], "t", "EPSG:3857")], POLY_SCHEMA)
    lon, lat = spatial.unified_districts(df).collect()[0].coordinates[0][0][0]
    assert abs(lon + 118.0) < 1e-9 and abs(lat - 34.0) < 1e-9


def test_unknown_crs_fails(spark):
    df = spark.createDataFrame([(1, "M", "Unified", "Polygon", [[[[1.0, 2.0]]]], "t", "EPSG:2229")], POLY_SCHEMA)
    with pytest.raises(Exception, match="unsupported CRS"):
        spatial.unified_districts(df).collect()


def test_shuffle_join_path_matches_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        index = spatial.polygon_index(spatial.unified_districts(_districts(spark)), 1.0)
        large = spatial.sized_index(index, max_edges=0)
        pts = _points(spark, [p for p, _ in CASES] + [(None, None)] * 20)
        out = spatial.assign_district(pts, large, cell=1.0)
        got = {r.id: r.DistrictName for r in out.collect()}
        assert len(got) == len(CASES) + 20
        assert [got[i] for i in range(len(CASES))] == [name for _, name in CASES]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

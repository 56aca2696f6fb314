"""Point-in-polygon assignment of school districts, written with DataFrame operations.

Spark has no containment predicate, so districts are turned into a grid index:

* every polygon part is cut to the square cells its bounding box covers;
* each cell keeps, per candidate part, only the edges that can matter for a point in the
  cell: edges whose latitude range meets the cell's latitude band and that reach the
  cell's western edge (a horizontal ray cast east from the point can only cross those);
* a point joins the one index row of its cell (an equi-join, no nested loop) and the
  even-odd ray test runs over the carried edges with ``aggregate``.

Each ring is judged by itself: a part contains a point that lies inside its outer ring
and inside none of its holes, which may overlap; a point on any edge is not contained.  The index depends only on the district layer, never on the number of fact
rows; it is broadcast when its measured edge count is under a limit, so fact rows stay
where they are, and otherwise joined by cell with adaptive skew splitting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEB_MERCATOR_RADIUS = 6378137.0
DEFAULT_CELL_DEGREES = 0.25
BROADCAST_MAX_EDGES = 1_000_000
# Rows without a usable point get a key outside every real cell, spread over this many
# values (by a hash of the row) so that a shuffle join never gathers them in one task.
KEYLESS_SPREAD = 4096
COORDS_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def _mercator_to_lonlat(v: Column) -> Column:
    """Inverse spherical Web Mercator (EPSG:3857 metres) to longitude and latitude degrees."""
    lon = F.degrees(v[0] / F.lit(WEB_MERCATOR_RADIUS))
    lat = F.degrees(F.lit(2.0) * F.atan(F.exp(v[1] / F.lit(WEB_MERCATOR_RADIUS))) - F.lit(math.pi / 2))
    return F.array(lon, lat)


def to_degrees(polygons: DataFrame) -> DataFrame:
    """Express ``coordinates`` in EPSG:4326 degrees.

    A null CRS means degrees already; EPSG:3857 is converted vertex by vertex; any other
    CRS fails the job instead of guessing.
    """
    crs = F.col("crs")
    converted = F.transform("coordinates", lambda part: F.transform(
        part, lambda ring: F.transform(ring, _mercator_to_lonlat)))
    failure = F.raise_error(F.concat(F.lit("unsupported CRS for district polygons: "), crs)).cast(COORDS_TYPE)
    coords = (F.when(crs.isNull() | (crs == "EPSG:4326"), F.col("coordinates"))
              .when(crs == "EPSG:3857", converted)
              .otherwise(failure))
    return polygons.withColumn("coordinates", coords)


def unified_districts(polygons: DataFrame, district_type: str = "Unified") -> DataFrame:
    """Districts of one type (exact match), with polygons in degrees."""
    chosen = polygons.where(F.col("DistrictType") == F.lit(district_type))
    return to_degrees(chosen).select("feature_id", "DistrictName", "coordinates")


def _ring_edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        ring[i][0].alias("x1"), ring[i][1].alias("y1"),
        ring[(i + 1) % n][0].alias("x2"), ring[(i + 1) % n][1].alias("y2")))


def polygon_index(districts: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Grid index of district parts: one row per cell ``(_cx, _cy)`` with candidate parts.

    ``cands`` is sorted by ``feature_id`` so the first contained candidate is the
    lowest-numbered district.
    """
    eps = cell * 1e-6
    parts = districts.select("feature_id", "DistrictName", F.posexplode("coordinates").alias("part", "rings"))
    rings = F.filter("rings", lambda r: F.size(r) >= 2)
    outer = F.col("rings")[0]
    xs = F.transform(outer, lambda v: v[0])
    ys = F.transform(outer, lambda v: v[1])
    parts = parts.where(F.size(outer) >= 2).select(
        "feature_id", "DistrictName", "part",
        F.transform(rings, _ring_edges).alias("rings"),
        F.floor((F.array_min(xs) - eps) / cell).alias("_x0"), F.floor((F.array_max(xs) + eps) / cell).alias("_x1"),
        F.floor((F.array_min(ys) - eps) / cell).alias("_y0"), F.floor((F.array_max(ys) + eps) / cell).alias("_y1"))
    cells = (parts.withColumn("_cx", F.explode(F.sequence("_x0", "_x1")))
             .withColumn("_cy", F.explode(F.sequence("_y0", "_y1"))))
    band_lo = F.col("_cy") * cell - eps
    band_hi = (F.col("_cy") + 1) * cell + eps
    west = F.col("_cx") * cell - eps
    near = F.transform("rings", lambda ring: F.filter(ring, lambda e: (F.greatest(e["y1"], e["y2"]) >= band_lo)
                                                      & (F.least(e["y1"], e["y2"]) <= band_hi)
                                                      & (F.greatest(e["x1"], e["x2"]) >= west)))
    cand = cells.select("_cx", "_cy", F.struct("feature_id", "DistrictName", "part", near.alias("rings")).alias("c"))
    cand = cand.where(F.size(F.col("c.rings")[0]) > 0)
    return cand.groupBy("_cx", "_cy").agg(F.array_sort(F.collect_list("c")).alias("cands"))


def _position(edges: Column, px: Column, py: Column) -> Column:
    """Where ``(px, py)`` lies, by an even-odd ray test against a ring's ``edges``: 1 inside, -1 outside, 0 on an edge.

    Uses only products of coordinate differences, so dyadic inputs compare exactly.
    """
    def step(acc, e):
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        lhs = (px - x1) * (y2 - y1)
        rhs = (x2 - x1) * (py - y1)
        straddles = (y1 > py) != (y2 > py)
        crosses = straddles & F.when(y2 > y1, lhs < rhs).otherwise(lhs > rhs)
        on_edge = ((px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
                   & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)) & (lhs == rhs))
        return F.struct((acc["n"] + F.when(crosses, 1).otherwise(0)).alias("n"), (acc["on"] | on_edge).alias("on"))

    start = F.struct(F.lit(0).alias("n"), F.lit(False).alias("on"))
    result = F.aggregate(edges, start, step)
    return F.when(result["on"], 0).when(result["n"] % 2 == 1, 1).otherwise(-1)


def _contains(rings: Column, px: Column, py: Column) -> Column:
    """Whether a point lies inside the first ring and outside all others, on the edge of none."""
    return (_position(rings[0], px, py) == 1) & F.forall(F.slice(rings, F.lit(2), F.size(rings)), lambda hole: _position(hole, px, py) == -1)


def sized_index(index: DataFrame, max_edges: int = BROADCAST_MAX_EDGES) -> DataFrame:
    """Broadcast the index only when its measured edge count is under ``max_edges``."""
    total = index.agg(F.sum(F.aggregate("cands", F.lit(0).cast("long"),
                                        lambda acc, c: acc + F.size(F.flatten(c["rings"]))))).first()[0] or 0
    return F.broadcast(index) if total <= max_edges else index


def _with_candidates(df: DataFrame, index: DataFrame, lon: str, lat: str, cell: float) -> DataFrame:
    x, y = F.col(lon), F.col(lat)
    valid = x.isNotNull() & y.isNotNull() & (F.abs(x) <= 360) & (F.abs(y) <= 90)
    hashable = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]
    spread = -F.lit(10 ** 12) - F.pmod(F.xxhash64(*hashable), F.lit(KEYLESS_SPREAD))
    keyed = df.withColumns({"_cx": F.when(valid, F.floor(x / cell)).otherwise(F.lit(0).cast("long")),
                            "_cy": F.when(valid, F.floor(y / cell)).otherwise(spread)})
    return keyed.join(index, ["_cx", "_cy"], "left").drop("_cx", "_cy")


def matching_candidates(lon: str = "Longitude", lat: str = "Latitude") -> Column:
    px, py = F.col(lon), F.col(lat)
    return F.filter("cands", lambda c: _contains(c["rings"], px, py))


def assign_district(df: DataFrame, index: DataFrame, lon: str = "Longitude", lat: str = "Latitude",
                    cell: float = DEFAULT_CELL_DEGREES, name: str = "DistrictName") -> DataFrame:
    """Add the name of the lowest-numbered district strictly containing each row's point.

    Null when a coordinate is missing or no district contains the point.  One output row
    per input row: the index has one row per cell and is left-joined.
    """
    joined = _with_candidates(df, index, lon, lat, cell)
    first = F.get(matching_candidates(lon, lat), 0)
    return joined.withColumn(name, first["DistrictName"]).drop("cands")


def point_matches(points: DataFrame, index: DataFrame, lon: str = "Longitude", lat: str = "Latitude",
                  cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Every (distinct point, district) pair where the district strictly contains the point."""
    distinct = points.select(lon, lat).where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).distinct()
    joined = _with_candidates(distinct, index, lon, lat, cell)
    hits = joined.select(lon, lat, F.explode(matching_candidates(lon, lat)).alias("m"))
    return hits.select(lon, lat, F.col("m.feature_id").alias("feature_id"),
                       F.col("m.DistrictName").alias("DistrictName")).distinct()


SPATIAL_METRICS = ("total", "matched", "unmatched", "missing_coordinates", "outside_polygons")


def spatial_match_report(assigned: DataFrame, lon: str = "Longitude", lat: str = "Latitude",
                         name: str = "DistrictName") -> DataFrame:
    """Rows matched, unmatched, without coordinates, and with coordinates outside every district."""
    missing = F.col(lon).isNull() | F.col(lat).isNull()
    unmatched = F.col(name).isNull()
    agg = assigned.agg(F.count(F.lit(1)).alias("total"), F.count(name).alias("matched"),
                       F.count_if(unmatched).alias("unmatched"), F.count_if(missing).alias("missing_coordinates"),
                       F.count_if(unmatched & ~missing).alias("outside_polygons"))
    return agg.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("count"))
                                         for m in SPATIAL_METRICS])))

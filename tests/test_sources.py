"""Readers: monthly CSV exports with drifting and repeated headers, rate CSV, GeoJSON."""

from __future__ import annotations

import datetime as dt
import json
import os

from homestat.sources import scan_csv, scan_geojson, scan_monthly_csv, scan_rate_csv


def _write(path, lines):
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_monthly_csv_aligns_by_name_and_skips_months(spark, tmp_dir):
    # Exports made up for the test: columns reordered, added and repeated between months.
    _write(f"{tmp_dir}/CRMLSSold202401.csv", ["ListingKey,PropertyType,ClosePrice", "a,Residential,100", "b,Land,NA"])
    _write(f"{tmp_dir}/CRMLSSold202403.csv", ["ClosePrice,ListingKey,PropertyType,City",
                                              '"1,200",c,Residential,"Fresno, CA"', "N/A,d,Residential,"])
    _write(f"{tmp_dir}/CRMLSSold202404.csv", ["ListingKey,ClosePrice,ClosePrice", "e,5,6"])
    _write(f"{tmp_dir}/CRMLSSold202501.csv", ["ListingKey,ClosePrice", "f,7"])
    manifest = spark.createDataFrame([
        ("CRMLSSold202401.csv", "Sold", "2024-01", ["ListingKey", "PropertyType", "ClosePrice"]),
        ("CRMLSSold202403.csv", "Sold", "2024-03", ["ClosePrice", "ListingKey", "PropertyType", "City"]),
        ("CRMLSSold202404.csv", "Sold", "2024-04", ["ListingKey", "ClosePrice", "ClosePrice"]),
        ("CRMLSSold202501.csv", "Sold", "2025-01", ["ListingKey", "ClosePrice"]),
    ], "file_name string, feed string, year_month string, header array<string>")
    df = scan_monthly_csv(spark, tmp_dir, manifest, "Sold", as_of=dt.date(2025, 1, 15))
    got = sorted((r.ListingKey, r.PropertyType, r.ClosePrice, r.City, r["ClosePrice.1"], r.source_file)
                 for r in df.collect())
    assert got == [("a", "Residential", "100", None, None, "CRMLSSold202401.csv"),
                   ("b", "Land", None, None, None, "CRMLSSold202401.csv"),
                   ("c", "Residential", "1,200", "Fresno, CA", None, "CRMLSSold202403.csv"),
                   ("d", "Residential", None, None, None, "CRMLSSold202403.csv"),
                   ("e", None, "5", None, "6", "CRMLSSold202404.csv")]


def test_rate_csv_renames_by_position(spark, tmp_dir):
    _write(f"{tmp_dir}/rates.csv", ["DATE,SERIES", "2024-01-04,6.62", "2024-01-11,."])
    df = scan_rate_csv(spark, f"{tmp_dir}/rates.csv")
    assert [tuple(r) for r in df.collect()] == [("2024-01-04", "6.62"), ("2024-01-11", ".")]


def test_geojson_round_trip(spark, tmp_dir):
    doc = {"type": "FeatureCollection", "name": "districts",
           "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::3857"}},
           "features": [
               {"type": "Feature", "properties": {"DistrictName": "A USD", "DistrictType": "Unified"},
                "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
               {"type": "Feature", "properties": {"DistrictName": "B", "DistrictType": None},
                "geometry": {"type": "MultiPolygon",
                             "coordinates": [[[[0, 0], [2, 0], [2, 2], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}}]}
    with open(os.path.join(tmp_dir, "d.geojson"), "w") as fh:
        json.dump(doc, fh)
    rows = scan_geojson(spark, f"{tmp_dir}/d.geojson").orderBy("feature_id").collect()
    assert [(r.feature_id, r.DistrictName, r.DistrictType, r.geometry_type, r.crs, r.layer) for r in rows] == [
        (1, "A USD", "Unified", "Polygon", "EPSG:3857", "districts"),
        (2, "B", None, "MultiPolygon", "EPSG:3857", "districts")]
    assert rows[0].coordinates == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    assert len(rows[1].coordinates) == 2


def test_scan_csv_names_repeated_headers_and_nulls_missing_tokens(spark, tmp_dir):
    _write(f"{tmp_dir}/one.csv", ["k,ListPrice,ListPrice", "a,NA,5", 'b,"7",'])
    rows = sorted(tuple(r) for r in scan_csv(spark, f"{tmp_dir}/one.csv").collect())
    assert scan_csv(spark, f"{tmp_dir}/one.csv").columns == ["k", "ListPrice", "ListPrice.1"]
    assert rows == [("a", None, "5"), ("b", "7", None)]

"""The refresh from delivered files, on small files made up for the test."""

from __future__ import annotations

import csv
import json
import os

from homestat.plans.raw_files import land_raw_files, raw_files_refresh

SQUARE = [[-119.0, 36.0], [-118.0, 36.0], [-118.0, 37.0], [-119.0, 37.0], [-119.0, 36.0]]
SOLD_HEADER = ["ListingKey", "PropertyType", "CloseDate", "ListPrice", "UnparsedAddress", "Latitude", "Longitude"]
ODD_ADDRESS = ' 1 "Ocean", View\\\nRear\r\nUnit é,\t#3 '


def write_csv(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh, lineterminator="\n").writerows(rows)


def delivered(folder):
    for name in ("exports", "districts"):
        os.makedirs(f"{folder}/{name}")
    exports = f"{folder}/exports"
    write_csv(f"{exports}/CRMLSSold202401.csv", [SOLD_HEADER, ["a", "Residential", "1/5/2024", "100000.5", ODD_ADDRESS, "36.5", "-118.5"],
                                                 ["b", "Land", "1/5/2024", "1", "", "", ""]])
    write_csv(f"{exports}/CRMLSSold202402.csv", [SOLD_HEADER])  # a file without rows
    write_csv(f"{exports}/CRMLSSold202404.csv", [SOLD_HEADER[::-1], ["-1", "1", "null", "NA", "2024-02-30", "Residential", "c"]])
    write_csv(f"{exports}/CRMLSSold202701.csv", [SOLD_HEADER, ["late", "Residential", "", "1", "", "", ""]])  # not yet complete
    write_csv(f"{exports}/CRMLSListing202401.csv", [["PropertyType", "ListingKey", "ListingContractDate"], ["Residential", "d", "2024-01-02"]])
    write_csv(f"{exports}/notes.csv", [["nothing", "of interest"]])
    write_csv(f"{folder}/rates.csv", [["DATE", "SERIES"], ["2024-01-04", "6.5"], ["2024-01-11", "6.7"], ["2024-01-18", "."]])
    feature = {"type": "Feature", "id": 7, "properties": {"DistrictName": "Valley ", "DistrictType": "Unified"},
               "geometry": {"type": "Polygon", "coordinates": [SQUARE]}}
    with open(f"{folder}/districts/all.json", "w") as fh:
        json.dump({"type": "FeatureCollection", "name": "layer", "features": [feature]}, fh)
    return exports, f"{folder}/rates.csv", f"{folder}/districts"


def test_enriched_rows_from_files(spark, tmp_dir):
    found = raw_files_refresh(spark, *delivered(tmp_dir), out_dir=f"{tmp_dir}/out")
    assert sorted(map(tuple, found.collect())) == [
        ("Listing", "CRMLSListing202401.csv", "d", None, None, "2024-01", 6.6, None),
        ("Sold", "CRMLSSold202401.csv", "a", 100000.5, ODD_ADDRESS, "2024-01", 6.6, "Valley "),
        ("Sold", "CRMLSSold202404.csv", "c", None, None, None, None, None)]
    assert spark.read.parquet(f"{tmp_dir}/out/sold_enriched").count() == 2


def test_landed_rows_per_file(spark, tmp_dir):
    landed = land_raw_files(spark, *delivered(tmp_dir), f"{tmp_dir}/base")
    assert {(r["year_month"], r["feed"]): r["landed_rows"] for r in landed.collect()} == {
        ("2024-01", "Sold"): 2, ("2024-02", "Sold"): 0, ("2024-04", "Sold"): 1, ("2027-01", "Sold"): 1, ("2024-01", "Listing"): 1}

"""Column expressions: mixed-format dates, numeric repair, rounding and durations."""

from __future__ import annotations

import datetime as dt


from homestat.functions import days_between, parse_mixed_dates, repaired_double, round_half_even
from pyspark.sql import types as T


def test_mixed_dates_parse_per_row(spark):
    rows = [("1/5/2024",), ("2024-01-06",), ("2/30/2024",), ("",), (None,), ("2024-01-07T00:00:00",),
            (" 3/4/2025 ",), ("00/00/0000",), ("2026-13-01",), ("TBD",), ("N/A",), ("1/5/24",)]
    df = spark.createDataFrame(rows, "s string").select(parse_mixed_dates("s").alias("d"))
    got = [r.d for r in df.collect()]
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6), None, None, None, dt.datetime(2024, 1, 7),
                   dt.datetime(2025, 3, 4), None, None, None, None, None]
    assert df.schema["d"].dataType == T.TimestampNTZType()


def test_numeric_repair_accepts_only_plain_decimals(spark):
    rows = [("400700",), ("1144300.0",), (" 12 ",), ("-3.5",), ("1e3",), ("TBD",), ("1,250,000",), ("",),
            ("N/A",), ("NaN",), ("$5,000",), (None,), ("2%",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.v for r in df.select(repaired_double("s", T.StringType()).alias("v")).collect()]
    assert got == [400700.0, 1144300.0, 12.0, -3.5, 1000.0, None, None, None, None, None, None, None, None]


def test_numeric_repair_maps_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    got = [r.v for r in df.select(repaired_double("x", T.DoubleType()).alias("v")).collect()]
    assert got == [None, 1.5, None]


def test_rounding_is_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (3.5,), (0.125,), (-2.5,), (None,)], "x double")
    got = [r.v for r in df.select(round_half_even("x", 2).alias("v")).collect()]
    assert got == [1.01, 2.5, 3.5, 0.12, -2.5, None]
    zero = [r.v for r in df.select(round_half_even("x", 0).alias("v")).collect()]
    assert zero[1:5] == [2.0, 4.0, 0.0, -2.0]


def test_days_between_rounds_down(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1, 23)),
                                (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)),
                                (None, dt.datetime(2024, 1, 3))], "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(days_between("a", "b").alias("d")).collect()]
    assert got == [-1, 2, None]


def test_dispatch_literal_of_each_layout():
    from homestat.functions.dates import _required_literal
    assert [_required_literal(f) for f in ("M/d/yyyy", "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss", "yyyyMMdd")] == \
        ["/", "-", "T", None]


def test_layout_without_separator_is_still_tried(spark):
    df = spark.createDataFrame([("20240105",), ("2024-01-05",)], "s string")
    got = [r.d for r in df.select(parse_mixed_dates("s", ("yyyyMMdd", "yyyy-MM-dd")).alias("d")).collect()]
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5)]


def test_numeric_repair_matches_a_python_rule(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    plain = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")

    def expected(s):
        if s is None:
            return None
        t = s.strip(" ")
        if not plain.match(t):
            return None
        v = float(t)
        return None if v != v else v

    pieces = st.sampled_from(["1", "25", ".", "-", "+", "e", "E", "3", " ", ",", "TBD", "N/A", "0", "9", "$"])
    texts = st.lists(pieces, max_size=8).map("".join)

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.one_of(st.none(), texts), min_size=50, max_size=120))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = [r.v for r in df.select(repaired_double("s", T.StringType()).alias("v")).collect()]
        assert got == [expected(v) for v in values]

    check()


def test_dates_do_not_pass_through_the_session_time_zone(spark):
    texts = ["2024-03-10T02:30:00", "3/10/2024", "2024-03-10", "2024-02-30T00:00:00", "2024-03-10T25:00:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_mixed_dates("t").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in rows] == ["2024-03-10 02:30:00", "2024-03-10 00:00:00", "2024-03-10 00:00:00", None, None]

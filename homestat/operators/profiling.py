"""Column profiling and data-quality reports.

Each report is a single wide aggregate over the table (one scan, partial aggregation on
every task, a one-row final merge) reshaped into a long ``(feed, column_name, ...)``
table with ``inline``.  Nothing is collected to the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.functions.dates import DATE_FORMATS, coerce_date_column
from homestat.functions.flags import quote
from homestat.functions.numeric import nan_to_null, pct, repaired_double
from homestat.operators.cleaning import COORDINATE_FLAGS

# Groups of columns that describe the same thing in different ways; a group with two or
# more members present points at redundant columns.  Order inside a group is report order.
OVERLAP_GROUPS = (
    ("ids", ("ListingKey", "ListingKeyNumeric", "ListingId")),
    ("agent_name", ("ListAgentFullName", "ListAgentFirstName", "ListAgentLastName")),
    ("fireplace", ("FireplacesTotal", "FireplaceYN")),
    ("lot_size", ("LotSizeAcres", "LotSizeSquareFeet", "LotSizeArea", "LotSizeDimensions")),
    ("area", ("LivingArea", "BuildingAreaTotal", "AboveGradeFinishedArea", "BelowGradeFinishedArea")),
    ("parking", ("ParkingTotal", "GarageSpaces", "CoveredSpaces", "AttachedGarageYN")),
    ("floors", ("Stories", "Levels")),
    ("geography", ("City", "PostalCode", "CountyOrParish", "MLSAreaMajor", "SubdivisionName", "StateOrProvince")),
    ("street", ("StreetNumberNumeric", "UnparsedAddress")),
    ("compensation", ("BuyerAgencyCompensation", "BuyerAgencyCompensationType")),
    ("system", ("OriginatingSystemName", "OriginatingSystemSubName")),
    ("rate", ("year_month", "rate_30yr_fixed")),
)

_FLOATS = (T.FloatType, T.DoubleType)


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATS)


def present_value(field: T.StructField) -> Column:
    """The column with NaN mapped to null (NaN counts as missing everywhere)."""
    c = F.col(quote(field.name))
    return nan_to_null(c) if _is_float(field.dataType) else c


def _long(agg: DataFrame, structs: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*structs)))


def schema_profile(df: DataFrame, feed: str) -> DataFrame:
    """Per column: stored type, filled count, null count and null share (NaN is null)."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(present_value(f)).alias(f"_n{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("non_null"), F.col("_rows").alias("rows"))
               for i, f in enumerate(fields)]
    out = _long(agg, structs)
    null_count = F.col("rows") - F.col("non_null")
    return out.select("feed", "column_name", "data_type", "non_null", null_count.alias("null_count"),
                      pct(null_count, F.col("rows")).alias("null_pct"))


def _missing(field: T.StructField) -> Column:
    c = F.col(quote(field.name))
    if isinstance(field.dataType, T.StringType):
        return c.isNull() | (F.trim(c) == "")
    if _is_float(field.dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_report(df: DataFrame, feed: str, threshold: float = 90.0) -> DataFrame:
    """Missing count and share per column (null, NaN or blank text); flags shares above ``threshold``.

    The flag compares the rounded share, so exactly 90.00 is not flagged.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(f.name).alias("column_name"),
                        F.col(f"_m{i}").alias("missing_count"), F.col("_rows").alias("rows"))
               for i, f in enumerate(fields)]
    out = _long(agg, structs).withColumn("missing_pct", pct(F.col("missing_count"), F.col("rows")))
    return (out.select("feed", "column_name", "missing_count", "missing_pct",
                       (F.col("missing_pct") > threshold).alias("flag90"))
            .orderBy(F.desc("missing_pct"), "column_name"))


def constant_empty_columns(df: DataFrame, feed: str) -> DataFrame:
    """Columns holding at most one distinct non-null value (constant) or none at all (empty).

    Decided from ``min``, ``max`` and ``count`` per column, so memory stays constant
    however many distinct values a column holds.
    """
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    aggs = []
    for i, f in enumerate(fields):
        v = present_value(f)
        aggs += [F.count(v).alias(f"_c{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(f.name).alias("column_name"),
                        ((F.col(f"_c{i}") == 0) | (F.col(f"_lo{i}") == F.col(f"_hi{i}"))).alias("is_constant"),
                        (F.col(f"_c{i}") == 0).alias("is_empty"))
               for i, f in enumerate(fields)]
    return _long(agg, structs).where("is_constant OR is_empty")


def overlap_groups(columns: DataFrame, feed: str, groups=OVERLAP_GROUPS) -> DataFrame:
    """Known overlap groups with two or more members among ``columns`` (a ``column_name`` table)."""
    spark = columns.sparkSession
    members = spark.createDataFrame(
        [(g, pos, gi, c) for gi, (g, cols) in enumerate(groups) for pos, c in enumerate(cols)],
        "group_name string, pos int, group_pos int, column_name string")
    present = columns.select("column_name").distinct()
    hits = members.join(F.broadcast(present), "column_name", "left_semi")
    grouped = hits.groupBy("group_name", "group_pos").agg(
        F.array_sort(F.collect_list(F.struct("pos", "column_name"))).alias("m"))
    return (grouped.where(F.size("m") >= 2)
            .orderBy("group_pos")
            .select(F.lit(feed).alias("feed"), "group_name",
                    F.transform("m", lambda s: s["column_name"]).alias("present_columns")))


def value_counts(df: DataFrame, column: str, feed: str | None = None,
                 order: str = "count", keep_null: bool = True) -> DataFrame:
    """Rows per value of ``column`` and their share of all rows (2 dp, halves to even).

    The total is an uncorrelated scalar subquery over the grouped counts themselves, so
    the source is scanned once (the subquery reuses the counts' exchange) and no join or
    window is needed.
    ``order`` is ``count`` (count descending, value ascending) or ``key`` (value ascending,
    null last).
    """
    c = F.col(quote(column))
    source = df if keep_null else df.where(c.isNotNull())
    counts = source.groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    cols = ([F.lit(feed).alias("feed")] if feed is not None else []) + [
        F.col(quote(column)), F.col("count"), pct(F.col("count"), total).alias("share_pct")]
    out = counts.select(*cols)
    if order == "count":
        return out.orderBy(F.desc("count"), F.asc_nulls_last(quote(column)))
    return out.orderBy(F.asc_nulls_last(quote(column)))


def category_conformance(df: DataFrame, column: str, value: str, feed: str) -> DataFrame:
    """Whether all non-null values equal ``value``, the share that does, and the rows that do not."""
    c = F.col(quote(column))
    rows = F.count(F.lit(1))
    matching = F.count_if(c == F.lit(value))
    return df.agg(
        F.lit(feed).alias("feed"),
        F.coalesce(F.bool_and(F.when(c.isNotNull(), c == F.lit(value))), F.lit(True)).alias("all_residential"),
        pct(matching, rows).alias("residential_share_pct"),
        (rows - matching).alias("non_residential_rows"),
    )


def date_coercion_audit(raw: DataFrame, columns, feed: str, formats=DATE_FORMATS) -> DataFrame:
    """Per date column: filled raw values, values read as dates, and values lost by parsing."""
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    present = [c for c in columns if c in types]
    aggs = []
    for i, c in enumerate(present):
        value = F.col(quote(c))
        filled = value.isNotNull() & (F.trim(value.cast("string")) != "")
        aggs += [F.count_if(filled).alias(f"_f{i}"),
                 F.count(coerce_date_column(quote(c), types[c], formats)).alias(f"_p{i}")]
    agg = raw.agg(*aggs)
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(c).alias("column_name"),
                        F.col(f"_f{i}").alias("raw_filled"), F.col(f"_p{i}").alias("parsed"),
                        (F.col(f"_f{i}") - F.col(f"_p{i}")).alias("newly_null"))
               for i, c in enumerate(present)]
    return _long(agg, structs)


def numeric_coercion_audit(raw: DataFrame, columns, feed: str) -> DataFrame:
    """Per measure column: non-null raw values (NaN included) and those repair turned null."""
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    present = [c for c in columns if c in types]
    aggs = []
    for i, c in enumerate(present):
        value = F.col(quote(c))
        aggs += [F.count(value).alias(f"_r{i}"),
                 F.count_if(value.isNotNull() & repaired_double(value, types[c]).isNull()).alias(f"_n{i}")]
    agg = raw.agg(*aggs)
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(c).alias("column_name"),
                        F.col(f"_r{i}").alias("raw_non_null"), F.col(f"_n{i}").alias("newly_null"))
               for i, c in enumerate(present)]
    return _long(agg, structs)


def date_range_report(cleaned: DataFrame, columns, feed: str, as_of: dt.date) -> DataFrame:
    """Per parsed date column: unparsed (null) rows, dates after ``as_of`` and dates before 2000."""
    present = [c for c in columns if c in cleaned.columns]
    # Built from text so the cutoffs are wall-clock midnights whatever the time zone.
    cutoff = F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")
    y2k = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    aggs = []
    for i, c in enumerate(present):
        v = F.col(quote(c))
        aggs += [F.count_if(v.isNull()).alias(f"_u{i}"), F.count_if(v > cutoff).alias(f"_f{i}"),
                 F.count_if(v < y2k).alias(f"_b{i}")]
    agg = cleaned.agg(*aggs)
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(c).alias("column_name"),
                        F.col(f"_u{i}").alias("unparsed_rows"), F.col(f"_f{i}").alias("future_date"),
                        F.col(f"_b{i}").alias("before_2000"))
               for i, c in enumerate(present)]
    return _long(agg, structs)


def flag_summary(df: DataFrame, flags, feed: str) -> DataFrame:
    """Rows raising each flag, the feed's rows and the flagged share."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f)).alias(f"_f{i}") for i, f in enumerate(flags)])
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(f).alias("flag"), F.col(f"_f{i}").alias("flagged"),
                        F.col("_rows").alias("rows"))
               for i, f in enumerate(flags)]
    return _long(agg, structs).withColumn("flagged_pct", pct(F.col("flagged"), F.col("rows")))


GEO_METRICS = (
    ("Total Rows", None),
    ("Valid Coordinates", "valid"),
    ("Missing Coordinates", "missing_coords_flag"),
    ("Zero Coordinates", "zero_coords_flag"),
    ("Invalid Longitude", "invalid_longitude_flag"),
    ("Out of State", "out_of_state_flag"),
)


def geo_quality_summary(df: DataFrame, feed: str) -> DataFrame:
    """Six coordinate-quality metrics: total, valid (no flag), and each coordinate flag."""
    any_flag = F.col(COORDINATE_FLAGS[0])
    for name in COORDINATE_FLAGS[1:]:
        any_flag = any_flag | F.col(name)
    aggs = [F.count(F.lit(1)).alias("_m0"), F.count_if(~any_flag).alias("_m1")]
    aggs += [F.count_if(F.col(name)).alias(f"_m{i + 2}") for i, name in enumerate(COORDINATE_FLAGS)]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(label).alias("metric"), F.col(f"_m{i}").alias("count"),
                        F.col("_m0").alias("_total"))
               for i, (label, _) in enumerate(GEO_METRICS)]
    return _long(agg, structs).select("feed", "metric", "count", pct(F.col("count"), F.col("_total")).alias("percent"))

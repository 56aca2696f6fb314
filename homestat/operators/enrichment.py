"""Mortgage-rate enrichment: clean the weekly series, resample to calendar months, and
attach each row's monthly rate by an equi-join on the month key.

The monthly table has exactly one row per calendar month between the first and last
observation, so its size is bounded by the span of the published series (a few hundred
rows per decade) and it is broadcast: the fact table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T

from homestat.functions.dates import coerce_date_column, month_key, parse_iso_date
from homestat.functions.flags import quote
from homestat.functions.numeric import repaired_double, round_half_even


def clean_rate_series(raw: DataFrame, date_col: str = "observation_date", rate_col: str = "MORTGAGE30US") -> DataFrame:
    """Valid weekly observations: ``YYYY-MM-DD`` date and a numeric rate (``.`` dropped)."""
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    date = parse_iso_date(quote(date_col)) if isinstance(types[date_col], T.StringType) \
        else F.col(quote(date_col)).cast("date")
    rate = repaired_double(quote(rate_col), types[rate_col])
    return (raw.select(date.alias("date"), rate.alias("rate_30yr_fixed"))
            .where(F.col("date").isNotNull() & F.col("rate_30yr_fixed").isNotNull()))


def resample_monthly(clean: DataFrame, digits: int = 4) -> DataFrame:
    """Calendar-month mean rate (``digits`` dp); months inside the span with no rate are null."""
    month = F.trunc("date", "month")
    by_month = clean.groupBy(month.alias("m")).agg(F.avg("rate_30yr_fixed").alias("_mean"))
    span = clean.agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m"))
    return (spine.join(by_month, "m", "left")
            .select(F.date_format("m", "yyyy-MM").alias("year_month"),
                    round_half_even(F.col("_mean"), digits).alias("rate_30yr_fixed"))
            .orderBy("year_month"))


def series_extent(clean: DataFrame) -> DataFrame:
    """Observation count, first and last date, lowest and highest rate."""
    return clean.agg(F.count(F.lit(1)).alias("observations"), F.min("date").alias("first_date"),
                     F.max("date").alias("last_date"), F.min("rate_30yr_fixed").alias("min_rate"),
                     F.max("rate_30yr_fixed").alias("max_rate"))


def latest_months(monthly: DataFrame, k: int = 12) -> DataFrame:
    """The last ``k`` months of a monthly table, in ascending order."""
    return monthly.orderBy(F.desc("year_month")).limit(k).orderBy("year_month")


def enrich_monthly_rate(df: DataFrame, date_col: str, monthly: DataFrame) -> DataFrame:
    """Add ``year_month`` (month of ``date_col`` parsed per row) and its ``rate_30yr_fixed``.

    A left equi-join on the month, not an as-of join: a month without a rate gives null.
    One output row per input row because the monthly table has one row per month.
    """
    parsed = coerce_date_column(quote(date_col), df.schema[date_col].dataType)
    keyed = df.withColumn("year_month", month_key(parsed))
    rates = monthly.select("year_month", "rate_30yr_fixed")
    return keyed.join(F.broadcast(rates), "year_month", "left")


def join_coverage(enriched: DataFrame, feed: str) -> DataFrame:
    """Rows with and without a rate; passes when every row found one."""
    rate = F.col("rate_30yr_fixed")
    return enriched.agg(F.lit(feed).alias("feed"), F.count(F.lit(1)).alias("rows"),
                        F.count(rate).alias("with_rate"), F.count_if(rate.isNull()).alias("without_rate")
                        ).withColumn("passed", F.col("without_rate") == 0)


def unmatched_months(enriched: DataFrame, feed: str, k: int = 10) -> DataFrame:
    """The ``k`` months with most rows lacking a rate (an unparsed date is its own group)."""
    counts = (enriched.where(F.col("rate_30yr_fixed").isNull())
              .groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("feed", F.lit(feed)))
    w = Window.partitionBy("feed").orderBy(F.desc("rows"), F.asc_nulls_last("year_month"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("feed", F.col("rank").cast("int").alias("rank"), "year_month", "rows")
            .orderBy("feed", "rank"))

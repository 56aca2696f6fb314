"""County price quartiles of the past twelve months, kept up to date from stored summaries instead of old exports.

A summary is a mergeable quantile sketch of one export's prices per county and close month.  An export brings its own
summaries, a partition of the table, so adding it reads nothing else and adding it again replaces what it brought.
Summaries merge in any order, and a late export counts in every window that its close months lie in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.functions.dates import month_key
from homestat.plans.common import cleaned
from homestat.session import new_run_dir
from homestat.sources.monthly import INGEST_START, file_name, last_complete_month
from homestat.sources.tables import SOLD

SUMMARIES = "CountyOrParish string, close_month string, transactions long, prices binary, source_file string"
# Items that a sketch keeps at its widest level.  The rank error falls almost in proportion: about 0.2 % at 1600,
# at any number of prices and merges; up to this number of prices it is exact.
SKETCH_SIZE = 1600


def add_price_summaries(sales: DataFrame, summaries_dir: str) -> None:
    """Summarise cleaned ``sales`` per export, county and close month and store them; an export's earlier summaries are replaced.

    Sales without a county, price or close date do not count.
    """
    summaries = (sales.where("CountyOrParish is not null and ClosePrice is not null and CloseDate is not null")
                 .groupBy("CountyOrParish", month_key("CloseDate").alias("close_month"), "source_file")
                 .agg(F.count("*").alias("transactions"), F.kll_sketch_agg_double("ClosePrice", SKETCH_SIZE).alias("prices")))
    (summaries.repartition("source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(summaries_dir))


def rolling_price_quartiles(summaries: DataFrame, first: str, last: str, months: int = 12) -> DataFrame:
    """Transactions and approximate quartiles per county and window of ``months`` months, for windows ending ``first`` to ``last``."""
    merged = F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices")
    monthly = summaries.groupBy("CountyOrParish", "close_month").agg(F.sum("transactions").alias("transactions"), merged)
    close = F.to_date(F.concat("close_month", F.lit("-01")))
    ends = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda later: F.date_format(F.add_months(close, later), "yyyy-MM"))
    windows = (monthly.select("*", F.explode(ends).alias("year_month")).where(F.col("year_month").between(first, last))
               .groupBy("CountyOrParish", "year_month").agg(F.sum("transactions").alias("transactions"), merged))
    quartile = lambda p: F.kll_sketch_get_quantile_double("prices", F.lit(p))
    return windows.select("CountyOrParish", "year_month", "transactions", quartile(0.25).alias("approx_p25"),
                          quartile(0.5).alias("approx_median"), quartile(0.75).alias("approx_p75"))


def rolling_county_price_quantiles(spark: SparkSession, base_dir: str, as_of=None, summaries_dir: str | None = None,
                                   months: list[str] | None = None) -> DataFrame:
    """Add monthly sold exports to the stored price summaries and report each county's quartiles of the past twelve months.

    ``summaries_dir`` holds the summaries between runs (default: a new folder).  ``months`` ('YYYY-MM') names the exports
    to add; default all.  One row per county and month up to the last complete one in whose twelve months homes were sold.
    """
    sales = cleaned(spark, base_dir, SOLD, as_of).select("source_file", "CountyOrParish", "ClosePrice", "CloseDate")
    if months is not None:
        sales = sales.where(F.col("source_file").isin([file_name(SOLD, month) for month in months]))
    summaries_dir = summaries_dir or f"{new_run_dir(spark, 'county-prices')}/summaries"
    add_price_summaries(sales, summaries_dir)
    return rolling_price_quartiles(spark.read.schema(SUMMARIES).parquet(summaries_dir), INGEST_START, last_complete_month(as_of))

"""Where listings stand over time and how long homes take to sell, from the status-change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.functions.dates import days_between
from homestat.sources.monthly import as_date
from homestat.sources.tables import HISTORY_TABLE, read_table

OFF_MARKET = ("Withdrawn", "Expired", "Canceled")


def status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that name a status, with their place ``at`` in the listing's history."""
    history = read_table(spark, base_dir, HISTORY_TABLE).where("MlsStatus is not null")
    return history.withColumn("at", F.struct("StatusChangeTimestamp", "HistoryKey"))


def month_number(c: Column) -> Column:
    """Months since the year 0, so that calendar months can be counted through."""
    return F.year(c) * 12 + F.month(c) - 1


def listing_month_end_status(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Status and asking price of every listing at each month's end, up to the last month completed by ``as_of``.

    Months without a change repeat the state before them.  The log is first brought down to one change per
    listing and month, so a listing with very many changes is no burden on any later step.
    """
    today = as_date(as_of)
    latest = today.year * 12 + today.month - 2
    state = F.struct("MlsStatus", "ListPrice", F.col("StatusChangeTimestamp").alias("changed_at"))
    month_ends = (status_changes(spark, base_dir).withColumn("month", month_number(F.col("StatusChangeTimestamp")))
                  .where(F.col("month") <= latest).groupBy("ListingKey", "month").agg(F.max_by(state, "at").alias("state")))
    following = F.lead("month", 1, latest + 1).over(Window.partitionBy("ListingKey").orderBy("month"))
    held = month_ends.select("ListingKey", "state", F.sequence("month", following - 1).alias("months"))
    month = F.col("month")
    return (held.select("ListingKey", "state", F.explode("months").alias("month"))
            .select("ListingKey", F.date_format(F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)), "yyyy-MM").alias("year_month"),
                    "state.*"))


def times_on_market(changes: DataFrame, end: Column) -> DataFrame:
    """One row per Residential listing that was ever active: its county, whole ``day``s on the market and whether it ``sold``.

    Time runs from the first active status to the sale.  Unsold listings count until they left the market for
    good, or until ``end`` if they are still on it.
    """
    at, status = F.col("at"), F.col("MlsStatus")
    off = status.isin(*OFF_MARKET)
    listings = (changes.groupBy(F.col("ListingKey").alias("key"))
                .agg(F.min_by(F.struct("CountyOrParish", "PropertyType"), "at").alias("first"),
                     F.min(F.when(status == "Active", at)).alias("active"), F.max(F.when(~off, at)).alias("last_on"))
                .where("first.PropertyType = 'Residential' and active is not null"))
    ends = (changes.join(listings, F.col("ListingKey") == F.col("key")).groupBy("key")
            .agg(F.first("first.CountyOrParish").alias("CountyOrParish"), F.first("active").alias("active"),
                 F.min(F.when((status == "Closed") & (at > F.col("active")), at)).alias("closed"),
                 F.min(F.when(off & (at > F.col("last_on")), at)).alias("left")))
    until = F.coalesce("closed.StatusChangeTimestamp", "left.StatusChangeTimestamp", end)
    return ends.select("CountyOrParish", days_between("active.StatusChangeTimestamp", until).alias("day"),
                       F.col("closed").isNotNull().alias("sold"))


def survival(times: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per ``group`` of the share not yet ``sold`` after each ``day`` with a sale.

    Rows are counted per group and day first; only those counts, one for each day, are put in order.
    """
    days = times.groupBy(group, "day").agg(F.count("*").alias("listings"), F.count_if("sold").alias("sold"))
    by_day = Window.partitionBy(group)
    at_risk = F.sum("listings").over(by_day.orderBy(F.col("day").desc()))
    share = F.product(1 - F.col("sold") / F.col("at_risk")).over(by_day.orderBy("day"))
    return days.withColumn("at_risk", at_risk).where("sold > 0").select(group, "day", "at_risk", "sold", share.alias("unsold_share"))


def time_to_sale_survival(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """How long homes take to sell per county, with homes still unsold or taken off the market counted in."""
    end = F.lit(as_date(as_of)).cast("timestamp_ntz")
    changes = status_changes(spark, base_dir).where(F.col("StatusChangeTimestamp") < end)
    return survival(times_on_market(changes, end), "CountyOrParish")


# Reference SQL (DuckDB) at the default as_of: the last change before each month's end is looked up month by month.
LISTING_MONTH_END_STATUS_SQL = """WITH h AS (SELECT * FROM mls_status_history WHERE MlsStatus IS NOT NULL),
m AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS month)
SELECT ListingKey, strftime(month, '%Y-%m') AS year_month, MlsStatus, ListPrice, StatusChangeTimestamp AS changed_at
FROM m JOIN h ON StatusChangeTimestamp < month + INTERVAL 1 MONTH
QUALIFY row_number() OVER (PARTITION BY ListingKey, month ORDER BY StatusChangeTimestamp DESC, HistoryKey DESC) = 1"""
# Each listing's changes are numbered, and each day's listings at risk counted one by one.
TIME_TO_SALE_SURVIVAL_SQL = """WITH h AS (SELECT *, row_number() OVER (PARTITION BY ListingKey ORDER BY StatusChangeTimestamp, HistoryKey) AS n,
    MlsStatus IN ('Withdrawn', 'Expired', 'Canceled') AS off
  FROM mls_status_history WHERE MlsStatus IS NOT NULL AND StatusChangeTimestamp < TIMESTAMP '2027-01-10'),
s AS (SELECT ListingKey, min(n) AS n FROM h WHERE MlsStatus = 'Active' GROUP BY ALL),
c AS (SELECT ListingKey, min(h.n) AS n FROM h JOIN s USING (ListingKey) WHERE MlsStatus = 'Closed' AND h.n > s.n GROUP BY ALL),
o AS (SELECT ListingKey, min(n) AS n FROM h WHERE off AND NOT EXISTS (
  SELECT 1 FROM h AS later WHERE later.ListingKey = h.ListingKey AND later.n > h.n AND NOT later.off) GROUP BY ALL),
t AS (SELECT f.CountyOrParish, c.n IS NOT NULL AS closed,
    floor(epoch(coalesce(e.StatusChangeTimestamp, TIMESTAMP '2027-01-10') - a.StatusChangeTimestamp) / 86400)::BIGINT AS day
  FROM s JOIN h AS a ON a.ListingKey = s.ListingKey AND a.n = s.n
  JOIN h AS f ON f.ListingKey = s.ListingKey AND f.n = 1 AND f.PropertyType = 'Residential'
  LEFT JOIN c ON c.ListingKey = s.ListingKey LEFT JOIN o ON o.ListingKey = s.ListingKey
  LEFT JOIN h AS e ON e.ListingKey = s.ListingKey AND e.n = coalesce(c.n, o.n)),
d AS (SELECT CountyOrParish, day, count(*) AS sold FROM t WHERE closed GROUP BY ALL),
r AS (SELECT d.CountyOrParish, d.day, any_value(d.sold) AS sold, count(*) AS at_risk
  FROM d JOIN t ON t.CountyOrParish IS NOT DISTINCT FROM d.CountyOrParish AND t.day >= d.day GROUP BY ALL)
SELECT CountyOrParish, day, at_risk, sold,
  product(1 - sold / at_risk) OVER (PARTITION BY CountyOrParish ORDER BY day) AS unsold_share FROM r"""

"""Full refresh of each feed: monthly files to the written, enriched, cleaned, flagged
(and for sold: engineered and district-assigned) table plus its reports.

Every stage is written as a table of its own; ``observe`` counts the rows leaving it inside
that same pass, so conservation is checked without re-reading anything.  Each written table
is read back before the next step, which cuts the lineage and lets a lost executor recompute
from files, not from the start of the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homestat.operators.cleaning import clean, drop_repeated_headers, quality_flags, residential
from homestat.operators.enrichment import enrich_monthly_rate, join_coverage
from homestat.operators.features import engineer_features
from homestat.operators.market import representative_sample, segment_summary, top_segments
from homestat.operators.spatial import DEFAULT_CELL_DEGREES, assign_district
from homestat.plans.common import (
    ENGINEERED_SOLD_SQL,
    FEED_RATE_DATE,
    FLAGGED_LISTINGS_SQL,
    MONTHLY_RATES_SQL,
    ConservationError,
    district_index,
    landed_rows,
    monthly_rates,
    with_district_sql,
)
from homestat.plans.features import SAMPLE_COLUMNS
from homestat.session import new_run_dir
from homestat.sources.files import write_csv, write_table
from homestat.sources.monthly import monthly_rows
from homestat.sources.tables import LISTING, SOLD


def _count_obs(df: DataFrame, name: str, *extra) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra), obs


def _ingest(spark: SparkSession, base_dir: str, feed: str, out: str, as_of) -> tuple[DataFrame, list]:
    """Write the combined table of ``feed``; return it read back and the ingest stage counts."""
    eligible = monthly_rows(spark, base_dir, feed, as_of)
    per_file = landed_rows(spark, base_dir, feed, as_of)
    watched, obs = _count_obs(eligible, f"{feed}_union",
                              F.count_if(F.col("PropertyType") == "Residential").alias("residential"))
    rows = residential(watched)
    if feed == LISTING:
        rows = drop_repeated_headers(rows)
    write_table(rows, f"{out}/combined")
    got = obs.get
    stages = [("union", per_file, got["rows"]), ("residential_filter", got["rows"], got["residential"])]
    return rows.sparkSession.read.parquet(f"{out}/combined"), stages


def _stage(rows: DataFrame, stages: list, stage: str, path: str, *measures) -> tuple[DataFrame, dict]:
    """Write a stage's ``rows`` to ``path`` and note their number; return them read back, and the counted ``measures``."""
    watched, seen = _count_obs(rows, f"{stage}_stage", *measures)
    write_table(watched, path)
    counts = seen.get
    stages.append((stage, stages[-1][2], counts["rows"]))
    return rows.sparkSession.read.schema(rows.schema).parquet(path), counts


def _cleaned_stages(spark: SparkSession, base_dir: str, feed: str, out: str, as_of) -> tuple[DataFrame, list]:
    """Write the combined, monthly rate, enriched, cleaned and flagged tables; return the last and all stage counts."""
    rows, stages = _ingest(spark, base_dir, feed, out, as_of)
    write_table(monthly_rates(spark, base_dir), f"{out}/monthly_rates")
    rates = spark.read.parquet(f"{out}/monthly_rates")
    rows, _ = _stage(enrich_monthly_rate(rows, FEED_RATE_DATE[feed], rates), stages, "rate_enrichment", f"{out}/enriched")
    rows, _ = _stage(clean(rows), stages, "cleaning", f"{out}/cleaned")
    rows, _ = _stage(quality_flags(rows), stages, "quality_flags", f"{out}/flagged")
    write_csv(join_coverage(rows, feed), f"{out}/rate_coverage")
    return rows, stages


def _audit(spark: SparkSession, feed: str, stages: list, out: str) -> DataFrame:
    audit = spark.createDataFrame([(feed, s, int(i), int(o)) for s, i, o in stages],
                                  "feed string, stage string, rows_in bigint, rows_out bigint")
    removed = F.col("rows_in") - F.col("rows_out")
    audit = audit.select("*", removed.alias("removed"), (removed == 0).alias("conserved"))
    write_csv(audit, f"{out}/row_count_audit")
    bad = [s for s, i, o in stages if s != "residential_filter" and i != o]
    if bad:
        raise ConservationError(f"{feed} stages changed the row count: {bad}")
    return audit


def sold_full_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None,
                      cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Run the sold chain end to end and write every table and report under ``out_dir``.

    Written: ``combined``, ``monthly_rates``, ``enriched`` (with rates), ``cleaned``, ``flagged``,
    ``engineered`` (with features and districts), ``summary_property_type``, ``summary_top_counties``, ``sample``, ``rate_coverage``, ``spatial_matches`` and
    ``row_count_audit``.  Returns the engineered table as written.
    """
    out = out_dir or new_run_dir(spark, "sold-refresh")
    flagged, stages = _cleaned_stages(spark, base_dir, SOLD, out, as_of)
    featured, o_feat = _count_obs(engineer_features(flagged), "sold_features")
    missing = F.col("Longitude").isNull() | F.col("Latitude").isNull()
    engineered, dist = _stage(assign_district(featured, district_index(spark, base_dir, cell), cell=cell), stages, "district_join",
                              f"{out}/engineered", F.count("DistrictName").alias("matched"),
                              F.count_if(missing).alias("missing_coordinates"))
    stages.insert(-1, ("features", stages[-1][1], o_feat.get["rows"]))
    _audit(spark, SOLD, stages, out)

    write_csv(segment_summary(engineered, "PropertyType"), f"{out}/summary_property_type")
    write_csv(top_segments(engineered, "CountyOrParish"), f"{out}/summary_top_counties")
    write_csv(representative_sample(engineered, SAMPLE_COLUMNS), f"{out}/sample")
    matches = spark.createDataFrame(
        [("total", dist["rows"]), ("matched", dist["matched"]), ("unmatched", dist["rows"] - dist["matched"]),
         ("missing_coordinates", dist["missing_coordinates"]),
         ("outside_polygons", dist["rows"] - dist["matched"] - dist["missing_coordinates"])],
        "metric string, count bigint")
    write_csv(matches, f"{out}/spatial_matches")
    return engineered


def listings_full_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Run the listings chain end to end and write its tables and reports under ``out_dir``.

    Written: ``combined``, ``monthly_rates``, ``enriched`` (with rates), ``cleaned``, ``flagged``,
    ``rate_coverage`` and ``row_count_audit``.  Returns the flagged table.
    """
    out = out_dir or new_run_dir(spark, "listings-refresh")
    flagged, stages = _cleaned_stages(spark, base_dir, LISTING, out, as_of)
    _audit(spark, LISTING, stages, out)
    return flagged


# Reference SQL (DuckDB) for the returned tables, at the default as_of.
SOLD_FULL_REFRESH_SQL = f"""SELECT e.source_file, e.ListingKey, strftime(e.CloseDate, '%Y-%m') AS year_month,
  r.rate_30yr_fixed, e.invalid_close_price_flag, e.negative_timeline_flag, e.out_of_state_flag, e.price_ratio,
  e.price_per_sqft, e.YrMo, e.listing_to_contract_days, e.contract_to_close_days, e.DistrictName
FROM ({with_district_sql(ENGINEERED_SOLD_SQL)}) e
LEFT JOIN ({MONTHLY_RATES_SQL}) r ON strftime(e.CloseDate, '%Y-%m') = r.year_month"""
LISTINGS_FULL_REFRESH_SQL = f"""SELECT e.source_file, e.ListingKey, strftime(e.ListingContractDate, '%Y-%m') AS year_month,
  r.rate_30yr_fixed, e.invalid_close_price_flag, e.invalid_living_area_flag, e.negative_timeline_flag,
  e.missing_coords_flag, e.out_of_state_flag
FROM ({FLAGGED_LISTINGS_SQL}) e
LEFT JOIN ({MONTHLY_RATES_SQL}) r ON strftime(e.ListingContractDate, '%Y-%m') = r.year_month"""

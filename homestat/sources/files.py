"""Readers for the lookup inputs as published (rate CSV, district GeoJSON) and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.session import new_run_dir

POLYGON_COORDS = "array<array<array<double>>>"
MULTIPOLYGON_COORDS = "array<array<array<array<double>>>>"


def scan_rate_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a published weekly rate CSV as text: first column the date, second the rate.

    Columns are renamed by position, so a renamed series header still loads.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    first, second = raw.columns[:2]
    return raw.select(F.col(f"`{first}`").alias("observation_date"), F.col(f"`{second}`").alias("MORTGAGE30US"))


def scan_geojson(spark: SparkSession, path: str, layer: str | None = None) -> DataFrame:
    """Load a GeoJSON FeatureCollection of district polygons.

    Returns one row per feature with ``feature_id`` (its ``id``, else its position in the file), the
    district properties, ``geometry_type``, ``coordinates`` nested as part, ring, vertex,
    [x, y] (a Polygon becomes a one-part MultiPolygon), the layer name and the layer CRS
    (``EPSG:nnnn``; null when the file names none).
    """
    geometry = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])
    feature = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", geometry),
    ])
    crs = T.StructType([T.StructField("properties", T.MapType(T.StringType(), T.StringType()))])
    schema = T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("crs", crs),
        T.StructField("features", T.ArrayType(feature)),
    ])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    crs_name = F.col("crs.properties")["name"]
    crs_code = F.regexp_extract(crs_name, r"EPSG:+(\d+)$", 1)
    exploded = doc.select(
        F.coalesce(F.lit(layer), F.col("name")).alias("layer"),
        F.when(crs_code != "", F.concat(F.lit("EPSG:"), crs_code)).alias("crs"),
        F.posexplode("features").alias("pos", "f"),
    )
    gtype = F.col("f.geometry.type")
    coords_text = F.col("f.geometry.coordinates")
    coordinates = (F.when(gtype == "Polygon", F.array(F.from_json(coords_text, POLYGON_COORDS)))
                   .when(gtype == "MultiPolygon", F.from_json(coords_text, MULTIPOLYGON_COORDS)))
    return exploded.select(
        F.coalesce("f.id", F.col("pos") + 1).cast("bigint").alias("feature_id"),
        F.col("f.properties")["DistrictName"].alias("DistrictName"),
        F.col("f.properties")["DistrictType"].alias("DistrictType"),
        gtype.alias("geometry_type"),
        coordinates.alias("coordinates"),
        F.col("layer"),
        F.col("crs"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's shared work folder and read it back, which cuts its lineage."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV folder at ``path`` (one part file per task, no index column)."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             na_tokens=None) -> DataFrame:
    """Read headed CSV text as strings (or with ``schema``), nulling the given missing tokens.

    Repeated header names get ``.1``, ``.2`` suffixes.  Use ``scan_monthly_csv`` for many
    monthly files whose layouts differ.
    """
    from homestat.sources.monthly import PANDAS_NA_TOKENS, dedupe_header
    tokens = list(PANDAS_NA_TOKENS if na_tokens is None else na_tokens)
    if schema is None:
        header = spark.read.option("header", False).csv(path).limit(1).collect()
        names = dedupe_header([str(v) for v in header[0]]) if header else []
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
           .option("escape", '"').option("multiLine", True).csv(path))
    cols = [F.when(~F.col(f"`{f.name}`").cast("string").isin(tokens), F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in schema.fields]
    return raw.select(*cols)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column a frame lacks is null for its rows."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out

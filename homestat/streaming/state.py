"""Current state of every listing: the latest monthly snapshot per ``ListingKey``.

The merge is a per-key maximum under a total order on snapshots, so it is associative,
commutative and idempotent: applying months one at a time in any order, re-applying a
month, or merging everything at once give the same table.  It runs as an aggregate
with map-side partial merging, so a listing with very many snapshots is reduced on every
task before the shuffle and never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from homestat.functions.flags import quote
from homestat.sources.files import saved
from homestat.sources.monthly import month_of_file
from homestat.sources.tables import LISTING
from homestat.streaming.ingest import eligible_stream


def snapshot_order(columns: list[str]) -> F.Column:
    """Greater is later: modification time (a missing time loses), then the export month,
    then a hash of the whole row so that remaining ties break the same way everywhere."""
    ts = F.col("ModificationTimestamp")
    return F.struct(ts.isNotNull().alias("has_ts"), ts.alias("ts"),
                    F.coalesce(month_of_file(F.col("source_file")), F.lit("")).alias("month"),
                    F.xxhash64(*[F.col(quote(c)) for c in columns]).alias("h"))


def latest_snapshots(snapshots: DataFrame, key: str = "ListingKey") -> DataFrame:
    """One row per non-null ``key``: the latest snapshot by :func:`snapshot_order`."""
    columns = snapshots.columns
    row = F.struct(*[F.col(quote(c)) for c in columns])
    merged = (snapshots.where(F.col(quote(key)).isNotNull())
              .groupBy(F.col(quote(key)).alias("_key"))
              .agg(F.max_by(row, snapshot_order(columns)).alias("_row")))
    return merged.select(*[F.col("_row")[c].alias(c) for c in columns])


BUCKETS = 64


def read_current_state(spark: SparkSession, state_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """The stored state; ``schema`` is only needed for one that may hold no listing yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(state_dir).drop("bucket")


def upsert(snapshots: DataFrame, state_dir: str, buckets: int = BUCKETS, key: str = "ListingKey") -> list[int]:
    """Merge snapshots (one month, or several) into the state stored in ``state_dir``; returns the buckets rewritten.

    The table is partitioned by a hash of the key, and ``buckets`` must stay the same for a table.  Only buckets that the
    snapshots fall into are read, and only those in which a listing changes are written, so applying a month again writes
    nothing.  Merged buckets are written aside before they replace the stored ones.
    """
    spark = snapshots.sparkSession
    fresh = saved(latest_snapshots(snapshots, key).withColumn("bucket", F.pmod(F.xxhash64(quote(key)), F.lit(buckets)).cast("int")),
                  "latest-snapshots")
    touched = [row["bucket"] for row in fresh.select("bucket").distinct().collect()]  # at most one row per bucket
    try:
        stored = spark.read.parquet(state_dir).where(F.col("bucket").isin(touched))
    except AnalysisException:
        stored = fresh.where("false")  # the first snapshots, or only empty exports before
    both = stored.withColumn("stored", F.lit(True)).unionByName(fresh.withColumn("stored", F.lit(False)), allowMissingColumns=True)
    columns = [c for c in both.columns if c != "stored"]
    row = F.struct(*[F.col(quote(c)) for c in both.columns])
    merged = saved(both.groupBy(F.col(quote(key)).alias("_key")).agg(
        F.max_by(row, F.struct(snapshot_order(columns), "stored")).alias("_row")).select("_row.*"), "merged-buckets")
    changed = [row["bucket"] for row in merged.where("not stored").select("bucket").distinct().collect()]
    (merged.where(F.col("bucket").isin(changed)).drop("stored").repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(state_dir))
    return sorted(changed)


def stream_current_state(spark: SparkSession, landing_dir: str, schema: T.StructType, state_dir: str, checkpoint_dir: str, as_of=None,
                         files_per_batch: int = 1, available_now: bool = True, key: str = "ListingKey") -> StreamingQuery:
    """Keep the latest snapshot of every listing up to date as listing exports land.

    A replayed batch merges into a state that may already hold it, which changes nothing, and exports arriving out of
    month order give the same state.
    """
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d").parquet(landing_dir))
    query = (eligible_stream(rows, LISTING, as_of).writeStream.foreachBatch(lambda batch, _: upsert(batch, state_dir, key=key) and None)
             .option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()

"""Incremental ingest of monthly exports as they land, with Structured Streaming.

The stream carries one small *notice* per delivered export: its name, where its rows lie and
when it landed.  A notice is written after the delivery is complete, so each batch reads the
exports it names whole, however many files they landed in.  A stop at any point followed by a
restart neither loses nor repeats rows:

* the combined table is partitioned by ``source_file`` and every batch is written with
  *dynamic partition overwrite*, so replaying a batch rewrites the same partitions;
* after a batch's data is committed, its export names are appended to an ingest log kept in
  the table folder (``_ingested``, hidden from readers).  The first delivery of an export
  counts; later ones are ignored, whether they come in the same batch or years after.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from homestat.functions.flags import quote
from homestat.operators.cleaning import drop_repeated_headers, residential
from homestat.sources.monthly import FILE_PREFIX, INGEST_START, last_complete_month, month_of_file
from homestat.sources.tables import LISTING

LOG_FOLDER = "_ingested"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingested_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """File names whose rows are fully committed to the combined table."""
    log = _read_or_none(spark, f"{table_dir.rstrip('/')}/{LOG_FOLDER}")
    return None if log is None else log.select("source_file").distinct()


def eligible_stream(rows: DataFrame, feed: str, as_of=None, start: str = INGEST_START) -> DataFrame:
    """Residential rows of ``feed`` exports whose month is complete at ``as_of``."""
    month = month_of_file(F.col("source_file"))
    keep = F.col("source_file").startswith(FILE_PREFIX + feed) & month.between(start, last_complete_month(as_of))
    out = residential(rows.where(keep))
    return drop_repeated_headers(out) if feed == LISTING else out


NOTICE = "source_file string, path string, landed_at timestamp"


def announce(spark: SparkSession, notices_dir: str, deliveries: list[tuple]) -> None:
    """Tell the stream of complete deliveries: (export name, folder or file that holds its rows, landing time)."""
    spark.createDataFrame(deliveries, NOTICE).coalesce(1).write.mode("append").parquet(notices_dir)


def _writer(schema: T.StructType, feed: str, table_dir: str, as_of):
    table_dir = table_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = ingested_files(spark, table_dir)
        fresh = batch if done is None else batch.join(done, "source_file", "left_anti")
        first = fresh.groupBy("source_file").agg(F.min_by("path", F.struct("landed_at", "path")).alias("path"))
        names: dict[str, list[str]] = {}
        for notice in first.collect():  # one row per export of this batch
            names.setdefault(notice["path"], []).append(notice["source_file"])
        if not names:
            return
        parts = [spark.read.schema(schema).parquet(path).where(F.col("source_file").isin(exports))
                 for path, exports in names.items()]
        (eligible_stream(reduce(DataFrame.unionByName, parts), feed, as_of)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(table_dir))
        log = [(name, batch_id) for exports in names.values() for name in exports]
        (spark.createDataFrame(log, "source_file string, batch_id long").coalesce(1)
         .write.mode("append").parquet(f"{table_dir}/{LOG_FOLDER}"))

    return write_batch


def stream_monthly_exports(spark: SparkSession, notices_dir: str, schema: T.StructType, feed: str,
                           table_dir: str, checkpoint_dir: str, as_of=None, files_per_batch: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Start ingesting the Parquet exports of ``feed`` announced in ``notices_dir`` into the table at ``table_dir``.

    ``schema`` is the export layout (the stream does not infer it).  With ``available_now`` the
    query processes what has landed and stops; otherwise it keeps polling for notices, of which
    it takes ``files_per_batch`` files at a time.
    """
    # Exports may land years apart (backfills), so no notice is ignored for its age.
    notices = (spark.readStream.schema(NOTICE).option("maxFilesPerTrigger", files_per_batch)
               .option("maxFileAge", "36500d").parquet(notices_dir))
    query = notices.writeStream.foreachBatch(_writer(schema, feed, table_dir, as_of)).option("checkpointLocation", checkpoint_dir)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def read_combined(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The combined table written by the stream, columns in the order of the exports' ``schema``; empty before the first row."""
    try:
        found = spark.read.parquet(table_dir).columns
    except AnalysisException:
        return spark.createDataFrame([], schema)
    # The schema spares the reader from guessing the type of source_file, the partition column.
    return spark.read.schema(schema).parquet(table_dir).select(*[quote(c) for c in schema.names if c in found])

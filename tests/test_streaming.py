"""Incremental ingest survives stops, replays and re-deliveries; the current state is order-free."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil

from pyspark.sql import functions as F

from homestat.plans.common import combined
from homestat.sources.tables import read_table
from homestat.streaming import announce, latest_snapshots, read_current_state, stream_current_state, stream_monthly_exports, upsert
from homestat.streaming.ingest import read_combined
from tests.conftest import data_dir


def _deliver(spark, base, folder, notices, files, parts=1):
    """Land each export in a folder of its own, in ``parts`` files, and then announce it."""
    table, landed = read_table(spark, base, "mls_sold"), []
    for name in files:
        path = f"{folder}/{len(os.listdir(folder)) if os.path.isdir(folder) else 0}"
        table.where(F.col("source_file") == name).repartition(parts).write.parquet(path)
        landed.append((name, path, dt.datetime(2025, 1, 1)))
    announce(spark, notices, landed)


def _rows(df):
    return sorted(tuple(r) for r in df.select("source_file", "ListingKey", "ClosePrice", "CloseDate").collect())


def test_stream_restart_replay_and_redelivery(spark, tmp_dir):
    base = data_dir("sf0.001")
    schema = read_table(spark, base, "mls_sold").schema
    files = [r.file_name for r in read_table(spark, base, "feed_files").where("feed = 'Sold'")
             .orderBy("landed_at").collect()]
    landing, notices, table, ckpt = (f"{tmp_dir}/{name}" for name in ("landing", "notices", "table", "ckpt"))
    # The first export is delivered twice before the first run, and exports come in several files.
    _deliver(spark, base, landing, notices, [files[0], files[0]], parts=3)
    _deliver(spark, base, landing, notices, files[:5], parts=2)
    stream_monthly_exports(spark, notices, schema, "Sold", table, ckpt).awaitTermination()
    # Simulate a stop after the last batch wrote its data but before it was committed:
    # the restarted query replays that batch.
    commits = sorted(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    shutil.rmtree(f"{table}/_ingested")  # the stop came before the log was written, too
    _deliver(spark, base, landing, notices, files[5:8])
    announce(spark, notices, [(f, f"{base}/mls_sold.parquet", dt.datetime(2026, 1, 1)) for f in files[8:] + files[:1]])
    stream_monthly_exports(spark, notices, schema, "Sold", table, ckpt, files_per_batch=3).awaitTermination()
    got = read_combined(spark, table, schema)
    assert _rows(got) == _rows(combined(spark, base, "Sold"))


def test_streams_without_residential_rows_or_exports_give_empty_tables(spark, tmp_dir):
    schema = read_table(spark, data_dir("sf0.001"), "mls_sold").schema
    land = spark.createDataFrame([("CRMLSSold202401.csv", "Land")], "source_file string, PropertyType string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in land.columns]
    land.select("*", *others).select(schema.names).write.parquet(f"{tmp_dir}/landed")
    for case, exports in (("land", [("CRMLSSold202401.csv", f"{tmp_dir}/landed", dt.datetime(2025, 1, 1))]), ("none", [])):
        notices, table, ckpt = (f"{tmp_dir}/{case}/{name}" for name in ("notices", "table", "ckpt"))
        announce(spark, notices, exports)
        stream_monthly_exports(spark, notices, schema, "Sold", table, ckpt).awaitTermination()
        found = read_combined(spark, table, schema)
        assert found.count() == 0 and found.columns == schema.names


def test_upsert_in_any_order_gives_one_state_and_keeps_untouched_buckets(spark, tmp_dir):
    base = data_dir("sf0.001")
    snapshots = combined(spark, base, "Listing").select("source_file", "ListingKey", "MlsStatus", "ListPrice", "ModificationTimestamp")
    months = sorted(r.source_file for r in snapshots.select("source_file").distinct().collect())
    random.Random(5).shuffle(months)
    states = [f"{tmp_dir}/state{i}" for i in range(2)]
    for state, order in zip(states, (months, months[::-1])):
        for start in range(0, len(months), 12):
            upsert(snapshots.where(F.col("source_file").isin(order[start:start + 12])), state, buckets=8)
    tables = [sorted(map(tuple, read_current_state(spark, state).select(snapshots.columns).collect())) for state in states]
    assert tables[0] == tables[1] == sorted(map(tuple, latest_snapshots(snapshots).collect()))

    def files():
        return {path: os.path.getmtime(path) for path in glob.glob(f"{states[0]}/bucket=*/*.parquet")}

    before = files()
    assert upsert(snapshots.where(F.col("source_file").isin(months[:3])), states[0], buckets=8) == [] and files() == before
    later = snapshots.limit(1).withColumn("ModificationTimestamp", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz")).withColumn("MlsStatus", F.lit("new"))
    (bucket,) = upsert(later, states[0], buckets=8)
    assert {path for path in before if path in files()} == {path for path in before if f"bucket={bucket}/" not in path}
    assert read_current_state(spark, states[0]).where("MlsStatus = 'new'").count() == 1


def test_streamed_current_state_matches_batch_merge(spark, tmp_dir):
    base = data_dir("sf0.001")
    table = read_table(spark, base, "mls_listings")
    files = [r.source_file for r in table.select("source_file").distinct().collect()]
    random.Random(9).shuffle(files)
    landing, state, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/state", f"{tmp_dir}/ckpt"
    half = len(files) // 2
    for group in (files[:half], files[half:] + files[:2]):
        (table.where(F.col("source_file").isin(group)).repartition("source_file")
         .write.mode("append").partitionBy("source_file").parquet(landing))
        stream_current_state(spark, landing, table.schema, state, ckpt, files_per_batch=4).awaitTermination()
    cols = ["ListingKey", "source_file", "MlsStatus", "ListPrice", "ModificationTimestamp"]
    got = sorted(tuple(r) for r in read_current_state(spark, state).select(cols).collect())
    want = sorted(tuple(r) for r in latest_snapshots(combined(spark, base, "Listing")).select(cols).collect())
    assert got == want

"""Content-addressed web archive: every payload is stored once, under its SHA-256 digest.

Record headers are kept exactly, apart from the payloads, and name the digest they belong to.  Reading
joins the two, checks every payload against its digest, and gives the original WARC records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.session import new_run_dir
from homestat.sources.tables import read_table

# Repeated payloads below this size are stored as responses: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def record_head(date: str) -> Column:
    """WARC and HTTP headers of a row of page_id, url, payload_bytes, payload_digest and refers_to."""
    number = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("none"))
    http = F.concat(F.lit(HTTP), number("payload_bytes"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    body = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), number("page_id"), F.lit(">"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), number("refers_to"), F.lit(">")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", body.cast("string")),
    ]
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("") for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), http)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive one record per page under ``path``: tables ``payloads`` and ``records``.

    The payload is the page's html in UTF-8, null counting as empty.  Of pages with equal payloads of at
    least 1000 bytes, that with the largest page_id is the response and the others revisit it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    # Copies are dropped before the shuffle, so a payload shared by many pages moves once per task.
    content.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{path}/payloads")
    rows = content.select("page_id", "url", "address", F.octet_length("payload").cast("long").alias("payload_bytes"),
                          F.sha1("payload").alias("payload_digest"))
    last = (rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("address")
            .agg(F.max("page_id").alias("last"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    own = F.coalesce(F.col("page_id") == F.col("last"), F.lit(False))
    records = rows.join(last, "address", "left").withColumn("refers_to", F.when(~own, F.col("last")))
    records.select("page_id", "address", record_head(date).alias("head")).write.parquet(f"{path}/records")


def header(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record: page_id, payload_bytes, payload_digest, record_type, refers_to, url, head and payload.

    Fails if a stored payload does not match its address.
    """
    intact = F.sha2("payload", 256) == F.col("address")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(intact, F.sha1("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "address")))
        .alias("payload_digest"))
    return spark.read.parquet(f"{path}/records").join(payloads, "address").select(
        "page_id", "payload_bytes", "payload_digest", header("WARC-Type").alias("record_type"),
        F.regexp_extract(header("WARC-Refers-To"), r"-?\d+", 0).cast("long").alias("refers_to"),
        header("WARC-Target-URI").alias("url"), "head", "payload")


def export_warc(archive: DataFrame, path: str) -> None:
    """Write the records of ``read_archive`` as gzipped WARC files that other tools can read."""
    body = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    (archive.select(F.concat("head", body).alias("record"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and say how each page is stored."""
    path = new_run_dir(spark, "web-archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Monthly MLS exports: the ingest window, file eligibility and the header-aware CSV reader.

Exports land as one file per feed and month (``CRMLSSoldYYYYMM.csv``,
``CRMLSListingYYYYMM.csv``).  A run ingests every month from the first ingest month
through the last *completed* month before ``as_of``; months without a file are skipped
and the current, partial month is left for a later run.
"""

from __future__ import annotations

import datetime as dt
import re
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.functions.flags import quote
from homestat.sources.files import union_by_name
from homestat.sources.tables import FEED_TABLES, MANIFEST_TABLE, read_table

INGEST_START = "2024-01"
DEFAULT_AS_OF = dt.date(2027, 1, 10)
FILE_PREFIX = "CRMLS"
MANIFEST = "file_name string, feed string, year_month string, header array<string>, size_bytes long, landed_at timestamp"
# Quotes inside a value are doubled, and values may hold line breaks.
CSV_OPTIONS = {"escape": '"', "multiLine": True}

# Text that pandas' CSV reader treats as missing by default; a CSV scan nulls these so
# that a file read here and a file read with pandas agree on what is missing.
PANDAS_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def as_date(as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def last_complete_month(as_of: dt.date | str | None) -> str:
    """The month before ``as_of``'s month, as ``YYYY-MM``."""
    first = as_date(as_of).replace(day=1)
    prev = first - dt.timedelta(days=1)
    return f"{prev.year:04d}-{prev.month:02d}"


def file_name(feed: str, year_month: str) -> str:
    """Export file name of a feed and ``YYYY-MM`` month: ``CRMLS<feed><YYYYMM>.csv``."""
    return f"{FILE_PREFIX}{feed}{year_month.replace('-', '')}.csv"


def file_name_col(feed: str, year_month: F.Column) -> F.Column:
    return F.concat(F.lit(FILE_PREFIX + feed), F.regexp_replace(year_month, "-", ""), F.lit(".csv"))


def month_of_file(source_file: F.Column) -> F.Column:
    """``YYYY-MM`` month encoded in an export file name, null when it has none."""
    digits = F.regexp_extract(source_file, r"(\d{6})\.[A-Za-z]+$", 1)
    return F.when(digits != "", F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2)))


def window_months(spark: SparkSession, as_of=None, start: str = INGEST_START) -> DataFrame:
    """One row per calendar month of the ingest window (``year_month`` text)."""
    end = last_complete_month(as_of)
    months = F.sequence(F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01")), F.expr("interval 1 month"))
    return (spark.range(1)
            .select(F.explode(F.when(F.lit(end >= start), months)).alias("m"))
            .select(F.date_format("m", "yyyy-MM").alias("year_month")))


def eligible_files(manifest: DataFrame, feed: str, as_of=None, start: str = INGEST_START) -> DataFrame:
    """Manifest rows of ``feed`` whose month lies in the ingest window."""
    end = last_complete_month(as_of)
    return manifest.where((F.col("feed") == feed) & F.col("year_month").between(start, end))


def monthly_rows(spark: SparkSession, base_dir: str, feed: str, as_of=None,
                 start: str = INGEST_START) -> DataFrame:
    """Rows of the landed export table of ``feed`` that belong to an eligible file.

    The manifest holds one row per landed file, so it is bounded by the number of months
    and is broadcast; the export table is filtered in place without a shuffle.
    """
    manifest = read_table(spark, base_dir, MANIFEST_TABLE)
    files = eligible_files(manifest, feed, as_of, start).select(F.col("file_name").alias("source_file"))
    table = read_table(spark, base_dir, FEED_TABLES[feed])
    return table.join(F.broadcast(files), "source_file", "left_semi")


def dedupe_header(header: list[str]) -> list[str]:
    """Name repeated CSV headers ``k, k.1, k.2`` (the convention of pandas)."""
    seen: dict[str, int] = {}
    names = []
    for name in header:
        if name in seen:
            seen[name] += 1
            names.append(f"{name}.{seen[name]}")
        else:
            seen[name] = 0
            names.append(name)
    return names


def csv_files(spark: SparkSession, directory: str) -> DataFrame:
    """Manifest of the monthly exports in ``directory``: one row per file, with its own first line as ``header``.

    Only the files' first lines are read, several at a time.  Files named otherwise and empty files are left out.
    """
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", f"{FILE_PREFIX}*.csv").load(directory)
              .select("path", "length", "modificationTime").collect())  # one row per feed and month

    def entry(file) -> tuple | None:
        name = file["path"].rsplit("/", 1)[-1]
        known = re.fullmatch(FILE_PREFIX + r"([A-Za-z]+)(\d{4})(\d{2})\.csv", name)
        first = known and spark.read.options(**CSV_OPTIONS).option("header", False).csv(file["path"]).head()
        return first and (name, known[1], f"{known[2]}-{known[3]}", [c or "" for c in first], file["length"], file["modificationTime"])

    with ThreadPool(8) as pool:
        rows = [row for row in pool.map(entry, listed) if row]
    return spark.createDataFrame(rows, MANIFEST)


def scan_csv_files(spark: SparkSession, directory: str, files: DataFrame, na_tokens=PANDAS_NA_TOKENS) -> DataFrame:
    """Read the CSV exports that ``files`` names (file_name, header) from ``directory``, aligned by column name.

    A single CSV scan over many files binds columns by position, which silently swaps
    columns whose order drifted between months.  Files are therefore grouped by their
    header, each group is read with a string schema built from it, and the groups are
    unioned by name; a column a file lacks is null for its rows.  Values stay text; typing
    is the job of the cleaning operators.  Values may hold line breaks, so a file is read by
    one task.  The plan grows with the number of distinct layouts, not with that of files.
    """
    groups: dict[tuple, list[str]] = {}
    for row in files.select("file_name", "header").collect():
        groups.setdefault(tuple(row["header"]), []).append(f"{directory.rstrip('/')}/{row['file_name']}")
    na = list(na_tokens)
    frames = []
    for header, paths in groups.items():
        names = dedupe_header(list(header))
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        raw = spark.read.schema(schema).options(**CSV_OPTIONS).option("header", True).option("enforceSchema", True).csv(sorted(paths))
        cols = [F.when(~F.col(quote(n)).isin(na), F.col(quote(n))).alias(n) for n in names]
        frames.append(raw.select(*cols, F.col("_metadata.file_name").alias("source_file")))
    if not frames:
        return spark.createDataFrame([], T.StructType([T.StructField("source_file", T.StringType())]))
    return union_by_name(frames)


def scan_monthly_csv(spark: SparkSession, directory: str, manifest: DataFrame, feed: str,
                     as_of=None, start: str = INGEST_START,
                     na_tokens=PANDAS_NA_TOKENS) -> DataFrame:
    """Read the CSV exports of ``feed`` in the ingest window, as :func:`scan_csv_files` does."""
    return scan_csv_files(spark, directory, eligible_files(manifest, feed, as_of, start), na_tokens)

"""Helpers the trained operators share: folds, bounded samples of labelled rows, saved tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.session import new_run_dir


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row falls into ``fold`` of ``folds``, by the CRC-32 of its key's text. Null keys fall into none."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows (all, if there are fewer), chosen by a hash of ``key``: the same on every run."""
    share = min(1.0, max_rows / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                   held_out: tuple[int, int] | None = None) -> DataFrame:
    """Columns ``doc_id``, ``text`` (null: empty) and ``label`` of a bounded sample of labelled rows.

    Rows in the held-out (folds, fold) are left out.

    The sample holds about ``max_rows`` label rows, so broadcasting it is safe at any corpus size and
    texts are never shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if held_out:
        known = known.where(~in_fold(F.col("doc_id"), *held_out))
    chosen = bounded_sample(known, "doc_id", max_rows).select("doc_id", F.col(label).cast("double").alias("label"))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the session's shared work folder and read them back, which cuts their lineage."""
    path = f"{new_run_dir(rows.sparkSession, name)}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

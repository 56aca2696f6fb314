"""Null-safe quality flags and identifier quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """A never-null boolean flag: a comparison with a missing value counts as False."""
    return F.coalesce(predicate, F.lit(False))


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces in export headers are literal."""
    return "`" + name.replace("`", "``") + "`"

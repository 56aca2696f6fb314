"""Date parsing and calendar arithmetic as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layouts accepted in the lifecycle date columns of the MLS exports, tried in this order.
# Parsing is strict: impossible dates (2/30/2024, month 13, 00/00/0000) give null.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss")
# The one layout with a time of day.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _required_literal(fmt: str) -> str | None:
    """A character every string matching ``fmt`` must contain: its first quoted literal,
    else its first separator; None when the layout has neither."""
    parts = fmt.replace("''", "").split("'")
    quoted = [p for i, p in enumerate(parts) if i % 2 == 1 and p]
    if quoted:
        return quoted[0][0]
    return next((ch for p in parts[::2] for ch in p if not ch.isalpha()), None)


def parse_mixed_dates(c: Column | str, formats=DATE_FORMATS) -> Column:
    """Parse trimmed text in any of ``formats``, per row; anything else becomes null.

    Returns ``timestamp_ntz``.  Blank text, junk and impossible calendar dates are null.
    A layout is only tried on text containing the separator it requires, which gives
    the same result while sparing most failed parse attempts.
    """
    text = F.trim(_col(c))
    tries = []
    for fmt in formats:
        if "H" in fmt:
            # Cast straight to a time without zone: a session zone's daylight-saving gap must not shift it.
            attempt = F.when(text.rlike(ISO_TIME), text.try_cast("timestamp_ntz"))
        else:
            attempt = F.try_to_date(text, fmt).cast("timestamp_ntz")
        need = _required_literal(fmt)
        tries.append(F.when(F.instr(text, need) > 0, attempt) if need else attempt)
    return F.coalesce(*tries)


def coerce_date_column(c: Column | str, data_type: T.DataType, formats=DATE_FORMATS) -> Column:
    """Parse a column that may arrive as text or already typed as a date or timestamp."""
    if isinstance(data_type, T.StringType):
        return parse_mixed_dates(c, formats)
    return _col(c).cast(T.TimestampNTZType())


def parse_iso_date(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text to a date, null when it does not parse."""
    return F.try_to_timestamp(F.trim(_col(c)), F.lit("yyyy-MM-dd")).cast(T.DateType())


def month_key(c: Column | str, pattern: str = "yyyy-MM") -> Column:
    """Calendar month of a date as text (``yyyy-MM`` or ``yyyyMM``); null stays null."""
    return F.date_format(_col(c), pattern)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (minus one hour is -1 day)."""
    seconds = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.floor(seconds / F.lit(86400)).cast(T.LongType())

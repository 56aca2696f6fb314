"""Numeric repair and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction, optional
# exponent.  Thousands separators, units and words such as TBD or N/A do not match.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing: map it to SQL null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def repaired_double(c: Column | str, data_type: T.DataType) -> Column:
    """Repair one measure column to ``double``.

    Numbers pass with NaN as null.  Text passes only when, trimmed, it is a plain decimal
    number; everything else (blank, ``TBD``, ``1,250,000``) becomes null.
    """
    c = _col(c)
    if isinstance(data_type, T.StringType):
        text = F.trim(c)
        value = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(T.DoubleType()))
    elif isinstance(data_type, (T.NumericType, T.BooleanType)):
        value = c.cast(T.DoubleType())
    else:
        value = c.try_cast(T.DoubleType())
    return nan_to_null(value)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round the scaled double half-to-even: ``rint(x * 10^d) / 10^d``.

    This is the rounding of NumPy and pandas (1.015 -> 1.01 because 101.49999... is below
    the half), which differs from decimal ``bround`` on values just below a half.
    """
    c = _col(c)
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half-to-even; null when ``whole`` is 0 or null."""
    return round_half_even(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), digits)

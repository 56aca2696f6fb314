"""Column expressions shared by the operators: parsing, repair, rounding and flags."""

from homestat.functions.dates import (
    DATE_FORMATS,
    days_between,
    month_key,
    parse_mixed_dates,
    parse_iso_date,
)
from homestat.functions.numeric import (
    PLAIN_DECIMAL,
    nan_to_null,
    repaired_double,
    round_half_even,
    pct,
)
from homestat.functions.flags import flag, quote

__all__ = [
    "DATE_FORMATS", "days_between", "month_key", "parse_mixed_dates", "parse_iso_date",
    "PLAIN_DECIMAL", "nan_to_null", "repaired_double", "round_half_even", "pct",
    "flag", "quote",
]

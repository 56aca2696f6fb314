"""Row-level cleaning: category filters, header repair, type repair and quality flags.

Every operator here is a narrow transformation (no shuffle) and keeps every row except
the explicit category filter: bad values are flagged, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.functions.dates import DATE_FORMATS, coerce_date_column
from homestat.functions.flags import flag, quote
from homestat.functions.numeric import repaired_double

# Lifecycle dates of a listing, in the order they normally happen (status change last).
DATE_COLUMNS = ("ListingContractDate", "PurchaseContractDate", "CloseDate", "ContractStatusChangeDate")
# Measures repaired to double by cleaning, then the point coordinates.
MEASURE_COLUMNS = ("ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "DaysOnMarket",
                   "BedroomsTotal", "BathroomsTotalInteger")
COORDINATE_COLUMNS = ("Latitude", "Longitude")

# Invalid-value rules: flag name, column, and whether zero is already invalid (<= 0)
# or only negatives are (< 0).
INVALID_VALUE_RULES = (
    ("invalid_close_price_flag", "ClosePrice", "non_positive"),
    ("invalid_living_area_flag", "LivingArea", "non_positive"),
    ("invalid_dom_flag", "DaysOnMarket", "negative"),
    ("invalid_beds_flag", "BedroomsTotal", "negative"),
    ("invalid_baths_flag", "BathroomsTotalInteger", "negative"),
)
TIMELINE_FLAGS = ("listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag")
COORDINATE_FLAGS = ("missing_coords_flag", "zero_coords_flag", "invalid_longitude_flag", "out_of_state_flag")
INVALID_VALUE_FLAGS = tuple(rule[0] for rule in INVALID_VALUE_RULES)

# California bounding box used for the out-of-state test: lat_min, lat_max, lon_min, lon_max.
CALIFORNIA_BBOX = (32.5, 42.0, -124.0, -114.0)


def filter_category(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(quote(column)) == F.lit(value))


def residential(df: DataFrame) -> DataFrame:
    return filter_category(df, "PropertyType", "Residential")


def repeated_header_columns(columns: list[str]) -> list[str]:
    """Columns that repeat an earlier header: ``k.1`` always, ``k_1`` when ``k`` exists."""
    present = set(columns)
    out = []
    for name in columns:
        if name.endswith(".1"):
            out.append(name)
        elif name.endswith("_1") and name[:-2] in present:
            out.append(name)
    return out


def drop_repeated_headers(df: DataFrame) -> DataFrame:
    """Drop repeated-header columns without comparing their values."""
    return df.drop(*repeated_header_columns(df.columns))


def select_present(df: DataFrame, columns) -> DataFrame:
    """Project the requested columns that exist, in the requested order."""
    present = set(df.columns)
    return df.select(*[quote(c) for c in columns if c in present])


def require_columns(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")


def coerce_dates(df: DataFrame, columns=DATE_COLUMNS, formats=DATE_FORMATS) -> DataFrame:
    """Parse the present date columns in place to ``timestamp_ntz``; bad values become null."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: coerce_date_column(quote(c), types[c], formats) for c in columns if c in types})


def enforce_numeric(df: DataFrame, columns=MEASURE_COLUMNS + COORDINATE_COLUMNS) -> DataFrame:
    """Repair the present measure columns in place to ``double``; stray text becomes null."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: repaired_double(quote(c), types[c]) for c in columns if c in types})


def _rule(column: str, kind: str) -> Column:
    value = F.col(quote(column))
    return value <= 0 if kind == "non_positive" else value < 0


def invalid_value_flags(df: DataFrame, rules=INVALID_VALUE_RULES) -> DataFrame:
    """Add never-null flags for non-positive prices and areas and negative counts.

    A missing value is not flagged; a column absent from the table gives False.
    """
    present = set(df.columns)
    return df.withColumns({
        name: flag(_rule(column, kind)) if column in present else F.lit(False)
        for name, column, kind in rules
    })


def clean(df: DataFrame) -> DataFrame:
    """Type repair then invalid-value flags: the cleaning stage of both feeds."""
    return invalid_value_flags(enforce_numeric(coerce_dates(df)))


def date_order_flags(df: DataFrame) -> DataFrame:
    """Timeline-order flags over parsed dates; equal dates pass, missing dates never flag."""
    require_columns(df, ("ListingContractDate", "PurchaseContractDate", "CloseDate"))
    listing, purchase, close = F.col("ListingContractDate"), F.col("PurchaseContractDate"), F.col("CloseDate")
    listing_after_close = flag(listing > close)
    purchase_after_close = flag(purchase > close)
    return df.withColumns({
        "listing_after_close_flag": listing_after_close,
        "purchase_after_close_flag": purchase_after_close,
        "negative_timeline_flag": listing_after_close | purchase_after_close | flag(listing > purchase),
    })


def geo_flags(df: DataFrame, bbox=CALIFORNIA_BBOX) -> DataFrame:
    """Coordinate-quality flags; they may overlap (a null latitude is missing and out of state)."""
    require_columns(df, COORDINATE_COLUMNS)
    lat, lon = F.col("Latitude"), F.col("Longitude")
    lat_min, lat_max, lon_min, lon_max = bbox
    inside = lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)
    return df.withColumns({
        "missing_coords_flag": lat.isNull() | lon.isNull(),
        "zero_coords_flag": flag((lat == 0) | (lon == 0)),
        "invalid_longitude_flag": flag(lon > 0),
        "out_of_state_flag": ~flag(inside),
    })


def quality_flags(df: DataFrame, bbox=CALIFORNIA_BBOX) -> DataFrame:
    """Timeline and coordinate flags: the second cleaning stage of both feeds."""
    return geo_flags(date_order_flags(df), bbox)


def filter_valid(df: DataFrame, bounds: dict) -> DataFrame:
    """Keep rows whose values suit one analysis: each column maps to ``"not_null"``,
    ``"positive"`` (> 0), ``"non_negative"`` (>= 0) or an inclusive ``(low, high)`` range.
    A null value never passes."""
    cond = F.lit(True)
    for column, rule in bounds.items():
        c = F.col(quote(column))
        if rule == "not_null":
            test = c.isNotNull()
        elif rule == "positive":
            test = c > 0
        elif rule == "non_negative":
            test = c >= 0
        else:
            low, high = rule
            test = c.between(low, high)
        cond = cond & flag(test)
    return df.where(cond)


def nonconforming_rows(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` is not exactly ``value``, null values included."""
    return df.where(~F.col(quote(column)).eqNullSafe(F.lit(value)))

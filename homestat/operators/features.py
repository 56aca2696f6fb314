"""Engineered sold features: price ratios, price per square foot, close month, durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.functions.dates import days_between, month_key
from homestat.functions.flags import flag

FEATURE_COLUMNS = ("price_ratio", "close_to_original_list_ratio", "price_per_sqft", "days_on_market",
                   "listing_to_contract_days", "contract_to_close_days")


def price_features(df: DataFrame) -> DataFrame:
    """Close-to-original-list ratio and price per square foot.

    The ratio is null when the original list price is exactly 0 (flagged) or a value is
    missing; negative divisors are computed, not flagged.  Price per square foot is null
    where the living area is invalid (<= 0) or missing.
    """
    close, original, area = F.col("ClosePrice"), F.col("OriginalListPrice"), F.col("LivingArea")
    bad_original = flag(original == 0)
    ratio = F.when(~bad_original, F.try_divide(close, original))
    return df.withColumns({
        "invalid_original_list_price_flag": bad_original,
        "price_ratio": ratio,
        "close_to_original_list_ratio": ratio,
        "price_per_sqft": F.when(~F.col("invalid_living_area_flag"), F.try_divide(close, area)),
    })


def timeline_features(df: DataFrame) -> DataFrame:
    """Days from listing to purchase contract and from contract to close, with flags."""
    to_contract = days_between("ListingContractDate", "PurchaseContractDate")
    to_close = days_between("PurchaseContractDate", "CloseDate")
    return df.withColumns({
        "days_on_market": F.col("DaysOnMarket"),
        "YrMo": month_key("CloseDate", "yyyyMM"),
        "listing_to_contract_days": to_contract,
        "contract_to_close_days": to_close,
        "invalid_listing_to_contract_flag": flag(to_contract < 0),
        "invalid_contract_to_close_flag": flag(to_close < 0),
    })


def engineer_features(df: DataFrame) -> DataFrame:
    """All engineered sold features, one output row per input row."""
    return timeline_features(price_features(df))

"""Column expressions used across the library.

Every function takes and returns a ``Column`` built from Spark built-ins, so
it stays inside whole-stage code generation.
"""

from tapeworks.functions.time import (
    MARKET_TZ,
    date_parts,
    date_string,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    epoch_second_to_date,
    file_name_date,
    instant_to_date,
    is_weekday,
    iso_week,
    on_dates,
    parse_iso_timestamp,
    trade_date,
    weekday_name,
    weekdays_between,
)
from tapeworks.functions.values import int32_or_null, normalize_code, safe_pct, sign_label

__all__ = [
    "MARKET_TZ",
    "date_parts",
    "date_string",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "epoch_second_to_date",
    "file_name_date",
    "instant_to_date",
    "int32_or_null",
    "is_weekday",
    "iso_week",
    "normalize_code",
    "on_dates",
    "parse_iso_timestamp",
    "safe_pct",
    "sign_label",
    "trade_date",
    "weekday_name",
    "weekdays_between",
]

"""Column expressions shared by the analyses: dates, flags, keys and rounding."""

from larkspur.functions.dates import (
    days_between,
    month_start,
    parse_us_clock_timestamp,
    parse_us_date,
    parse_us_day_timestamp,
    parse_ymd_date,
    year_bounds,
)
from larkspur.functions.expressions import (
    concat_key,
    flag_above,
    flag_at_least,
    ratio_half_up,
    signed_amount,
    trimmed,
)

__all__ = [
    "concat_key", "days_between", "flag_above", "flag_at_least", "month_start",
    "parse_us_clock_timestamp", "parse_us_date", "parse_us_day_timestamp",
    "parse_ymd_date", "ratio_half_up", "signed_amount", "trimmed",
    "year_bounds",
]

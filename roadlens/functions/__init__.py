"""Column expressions used across the operators. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from roadlens.functions.text import (
    is_decimal_number,
    is_integer_number,
    is_missing_text,
    null_if_missing,
    parse_grouped_int,
    strip_text,
    strip_tokens,
)
from roadlens.functions.calendar import (
    hour_of_day,
    in_time_window,
    is_weekend,
    iso_week,
    minutes_of_day,
    month_of_year,
    parse_date_dayfirst,
)

__all__ = [
    "hour_of_day",
    "in_time_window",
    "is_decimal_number",
    "is_integer_number",
    "is_missing_text",
    "is_weekend",
    "iso_week",
    "minutes_of_day",
    "month_of_year",
    "null_if_missing",
    "parse_date_dayfirst",
    "parse_grouped_int",
    "strip_text",
    "strip_tokens",
]

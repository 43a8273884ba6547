"""Column expressions shared by the jobs: text, numbers, dates and payloads."""

from .dates import month_start, roc_date, utc_day, utc_day_end
from .numbers import (
    exact_decimal,
    fits,
    missing_to_null,
    number_text,
    number_value,
    rounded,
    truncated,
    with_plain_digits,
    with_row_numbers,
)
from .once import computed_once
from .payload import cells_of, data_of, is_json_object, is_object, parsed, rows_of, stat_of, usable, usable_variant
from .text import blank_to_null, clean_symbol, normalize_trend, strip_space

__all__ = [
    "blank_to_null",
    "cells_of",
    "clean_symbol",
    "computed_once",
    "data_of",
    "exact_decimal",
    "fits",
    "is_json_object",
    "is_object",
    "missing_to_null",
    "month_start",
    "normalize_trend",
    "number_text",
    "number_value",
    "parsed",
    "roc_date",
    "rows_of",
    "rounded",
    "stat_of",
    "strip_space",
    "truncated",
    "usable",
    "usable_variant",
    "utc_day",
    "utc_day_end",
    "with_plain_digits",
    "with_row_numbers",
]

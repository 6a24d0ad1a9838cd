"""Column expressions shared by the operators."""

from lakeloom.functions.columns import (
    all_not_null,
    any_null,
    null_safe_row_equal,
    timestamp_utc,
    utc_date,
)

__all__ = ["all_not_null", "any_null", "null_safe_row_equal", "timestamp_utc", "utc_date"]

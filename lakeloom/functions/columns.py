"""Column helpers. All are built-in Spark expressions, so they stay inside generated code."""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*cols: str) -> Column:
    """True when none of ``cols`` is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def any_null(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_safe_row_equal(left, right, cols: list[str]) -> Column:
    """Every column equal, two NULLs counting as equal (``<=>``)."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def timestamp_utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session time zone."""
    seconds = calendar.timegm(dt.datetime(year, month, day, hour, minute, second).timetuple())
    return F.timestamp_seconds(F.lit(seconds))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def age_days(ts: str | Column, reference: Column) -> Column:
    """(reference - ts) in days as a double; negative for times after ``reference``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_micros(reference) - F.unix_micros(col)).cast("double") / F.lit(86_400_000_000.0)

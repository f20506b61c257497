"""Arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION_PATTERN = r"(\.\d{1,6})?"


def to_calendar_date(ts_col: str = "ts") -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(ts_col).cast("date")


def truncate_to_hour(ts_col: str = "ts") -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return to_calendar_date(ts_col).cast("timestamp_ntz") + F.expr(
        "INTERVAL 1 HOUR"
    ) * F.hour(ts_col)


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight at the start of ``day``."""
    return F.lit(day).cast("timestamp_ntz")


def is_on_or_before(last_day: date, ts_col: str = "ts") -> Column:
    """Check whether a timestamp falls on or before ``last_day``. Supports predicate pushdown."""
    return F.col(ts_col) < start_of_day(last_day + timedelta(days=1))


def is_between_dates(first_day: date, last_day: date, ts_col: str = "ts") -> Column:
    """Check whether a timestamp falls within the inclusive date range. Supports predicate pushdown."""
    return (F.col(ts_col) >= start_of_day(first_day)) & is_on_or_before(
        last_day, ts_col
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def add_days(ts: Column, days: Column | int) -> Column:
    """Add ``days`` 24-hour intervals to a timestamp."""
    return ts + F.expr("INTERVAL 24 HOURS") * days


def parse_timestamp(text: Column, allow_fractional_seconds: bool = False) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input.

    A plain cast would also accept padded strings, date-only values, time zone suffixes and the year 0000.
    """
    pattern = (
        _TIMESTAMP_PATTERN
        + (_FRACTION_PATTERN if allow_fractional_seconds else "")
        + r"\z"
    )
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))

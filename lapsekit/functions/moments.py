"""Mean and variance of event times, computed from exact sums that can be merged in any order.

Timestamps are large and close together, so computing variance from floating-point sums causes catastrophic
cancellation. The sum and sum of squares are stored as 38-digit integers and cast to double only in the last step.

The formulas are SQL strings, which are much cheaper to build than ``Column`` objects for hundreds of features.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TimeScale:
    """An encoding of timestamp ``ts`` on date ``day`` as the integer ``origin + of_day + of_clock``.

    Sums exclude the origin, which keeps them within 38 digits for hundreds of trillions of events per user.
    """

    name: str
    origin: int
    of_day: str
    of_clock: str


EPOCH_SECONDS_SCALE = TimeScale(
    name="seconds",
    origin=0,
    of_day="(unix_date(day) * 86400L)",
    of_clock="CAST(ts - CAST(day AS TIMESTAMP_NTZ) AS BIGINT)",
)
"""Whole seconds since 1970-01-01 00:00:00."""

LEGACY_DIGITS_SCALE = TimeScale(
    name="digits",
    origin=19700101000000,
    of_day="((year(day) * 10000L + month(day) * 100 + dayofmonth(day) - 19700101) * 1000000)",
    of_clock="(hour(ts) * 10000L + minute(ts) * 100 + second(ts))",
)
"""Legacy encoding: the decimal number ``yyyyMMddHHmmss``."""


def get_time_scale(compat: bool) -> TimeScale:
    """Return the legacy scale if ``compat`` is set, otherwise epoch seconds."""
    return LEGACY_DIGITS_SCALE if compat else EPOCH_SECONDS_SCALE


def cast_to_decimal(expr: str) -> str:
    """Return SQL that casts an integer expression to ``DECIMAL(38, 0)``."""
    return f"CAST({expr} AS DECIMAL(38, 0))"


def time_mean(n: str, total: str, scale: TimeScale = EPOCH_SECONDS_SCALE) -> str:
    """Return SQL for the mean of ``n`` timestamps with the exact sum ``total``; 0 if there are none."""
    if scale.origin:
        total = f"{total} + {cast_to_decimal(n)} * {scale.origin}"
    return f"IF({n} > 0, double({total}) / {n}, 0)"


def time_variance(n: str, total: str, sum_squares: str) -> str:
    """Return SQL for the population variance of ``n`` timestamps; exactly 0 if there are none or all are equal.

    Both sums are first centred on the rounded mean using exact arithmetic, which avoids catastrophic cancellation.
    """
    rounded_mean = cast_to_decimal(f"bigint(rint(double({total}) / {n}))")
    centred_sum = f"({total} - {rounded_mean} * {n})"
    centred_sum_squares = (
        f"({sum_squares} - {rounded_mean} * ({total} + {centred_sum}))"
    )
    return f"IF({n} > 1, (double({centred_sum_squares}) * {n} - pow({centred_sum}, 2)) / pow({n}, 2), 0)"

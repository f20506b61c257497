"""Summaries: everything that features need to know about a user's events of one action on one day.

Rows with the same action, user and day simply add up. So a summary may have one row per event, which costs nothing to
make, or be condensed to one row per key, which pays where it is stored, joined or used more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.moments import (
    LEGACY_DIGITS_SCALE,
    EPOCH_SECONDS_SCALE,
    TimeScale,
    cast_to_decimal,
)
from lapsekit.functions.times import to_calendar_date
from lapsekit.operators.activity import filter_valid_events

SUMMARY_KEY = ("action", "user_id", "day")

# Squared clock readings are summed in two 64-bit halves, which the busiest day of the busiest account cannot overflow.
_SQUARE_SPLIT_BASE = 2**18


@dataclass(frozen=True)
class Measure:
    """A quantity that can be totalled over days.

    Attributes:
        daily: Aggregate SQL for its value over the summary rows of one day.
        combine: The aggregate that combines days: ``sum``, or ``max`` for a value that rises with time.
        is_count: Whether it is a sum of plain integers, which is 0 rather than null over no days.
    """

    name: str
    daily: str
    combine: Callable[[str], Column] = F.sum
    is_count: bool = False

    @classmethod
    def count(cls, column: str) -> Measure:
        """The measure that adds up an integer column."""
        return cls(column, f"sum({column})", is_count=True)


N_EVENTS = Measure.count("n_events")
LAST_TS = Measure("last_ts", "max(last_ts)", F.max)


def time_sums(scale: TimeScale) -> tuple[Measure, Measure]:
    """The exact sums of the event times and of their squares.

    Within a day only the clock varies, so the work per event is 64-bit addition, and decimals appear once per day.
    """
    clock, high, low = (f"sum({column})" for column in _time_of_day_columns(scale))
    day = cast_to_decimal(scale.of_day)
    total = f"{day} * sum(n_events) + {clock}"
    squares = f"{day} * ({total} + {clock}) + {cast_to_decimal(high)} * {_SQUARE_SPLIT_BASE} + {low}"
    return Measure(f"{scale.name}_sum", total), Measure(
        f"{scale.name}_squares", squares
    )


def _time_of_day_columns(scale: TimeScale) -> dict[str, str]:
    square = f"{scale.of_clock} * {scale.of_clock}"
    return {
        f"{scale.name}_clock": scale.of_clock,
        f"{scale.name}_clock_square_high": f"{square} DIV {_SQUARE_SPLIT_BASE}",
        f"{scale.name}_clock_square_low": f"{square} % {_SQUARE_SPLIT_BASE}",
    }


def as_summary(events: DataFrame) -> DataFrame:
    """The attributable events as a summary with one row each. Columns that go unused are never computed."""
    clocks = [
        f"{value} AS {name}"
        for scale in (EPOCH_SECONDS_SCALE, LEGACY_DIGITS_SCALE)
        for name, value in _time_of_day_columns(scale).items()
    ]
    dated = filter_valid_events(events).withColumn("day", to_calendar_date())
    plan = ["plan"] if "plan" in events.columns else []
    return dated.selectExpr(
        *SUMMARY_KEY,
        "1L AS n_events",
        "ts AS first_ts",
        "ts AS last_ts",
        *clocks,
        *plan,
    )


def _summary_aggregates(scales: Sequence[TimeScale]) -> list[Column]:
    clocks = [column for scale in scales for column in _time_of_day_columns(scale)]
    combined = {"n_events": F.sum, "first_ts": F.min, "last_ts": F.max} | dict.fromkeys(
        clocks, F.sum
    )
    return [total(name).alias(name) for name, total in combined.items()]


def daily_summary(events: DataFrame, scales: Sequence[TimeScale] = ()) -> DataFrame:
    """The condensed summary: ``action, user_id, day, n_events, first_ts, last_ts``. Repeated events count.

    That is enough for counts and recency. Each of ``scales`` adds the sums for means and variances on that scale.
    """
    return as_summary(events).groupBy(*SUMMARY_KEY).agg(*_summary_aggregates(scales))


def aggregate_summary(summary: DataFrame, scale: TimeScale) -> DataFrame:
    """One row per key with all that labels and features need: also the sums on ``scale``, and the latest ``plan``."""
    # Picking a text value needs a sort, so a hash aggregate first shrinks the rows to one per plan.
    per_plan = summary.groupBy(*SUMMARY_KEY, "plan").agg(*_summary_aggregates([scale]))
    latest_plan = F.max(F.struct("last_ts", "plan"))["plan"].alias("plan")
    # Few keys have several plans, so combining them ahead of the shuffle would only cost a second sort.
    return (
        per_plan.repartition(*SUMMARY_KEY)
        .groupBy(*SUMMARY_KEY)
        .agg(*_summary_aggregates([scale]), latest_plan)
    )


def recent_counts(summary: DataFrame, starts: DataFrame, reach: int) -> DataFrame:
    """The counts of the users in ``starts``, with all that lie over ``reach`` days before their ``since`` on one day.

    From ``since`` on, these give the same totals as ``summary`` over all history and over up to ``reach`` days.
    """
    day = F.greatest("day", F.date_sub("since", reach + 1))
    return (
        summary.join(starts, "user_id")
        .withColumn("day", day)
        .select(*SUMMARY_KEY, "n_events")
    )


def last_events(summary: DataFrame) -> DataFrame:
    """The last event of each row of a summary. Labels come out the same from these as from all events."""
    return summary.select("user_id", "action", F.col("last_ts").alias("ts"), "plan")


def action_index(actions: Sequence[str]) -> Column:
    """Where a row's action stands in ``actions``, and so in any array that has one element per action."""
    cases = " ".join(
        f"WHEN '{action}' THEN {position}" for position, action in enumerate(actions)
    )
    return F.expr(f"CASE action {cases} END")


def explode_actions(actions: Sequence[str]) -> Column:
    """A generator of one row ``position, action`` per action, to take such arrays apart."""
    return F.posexplode(F.lit(list(actions))).alias("position", "action")

"""Transformations that derive user activity and active days from events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date
from lapsekit.spec import ChurnSpec

ACTIVITY_KEY = ("user_id", "ts", "plan")


def user_day_window() -> WindowSpec:
    """Return a window partitioned by user and ordered by day. Use it only on data aggregated to daily grain."""
    return Window.partitionBy("user_id").orderBy("day")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``ts``. These rows never affect labels or features."""
    return events.filter("user_id IS NOT NULL AND ts IS NOT NULL")


def filter_activity_events(events: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Return the events that count as user activity, including duplicates."""
    return events.filter(F.col("action").isin(*spec.activity_actions)).select(
        *ACTIVITY_KEY
    )


def deduplicate_activity(activity: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, ts, plan)`` rows. Nulls are kept and compare as equal."""
    return activity.select(*ACTIVITY_KEY).distinct()


def first_seen(activity: DataFrame) -> DataFrame:
    """Return each user's earliest activity timestamp as ``user_id, first_ts``."""
    return activity.groupBy("user_id").agg(F.min("ts").alias("first_ts"))


def active_days(activity: DataFrame) -> DataFrame:
    """Return distinct ``(day, user_id, plan)`` rows, so two plans on one day produce two rows. Nulls are kept."""
    return activity.select(
        to_calendar_date().alias("day"), "user_id", "plan"
    ).distinct()


def get_cohort_history(daily_activity: DataFrame, cohort_day: date) -> DataFrame:
    """Return all rows, past and future, for the users who were active on ``cohort_day``."""
    cohort = (
        daily_activity.filter(F.col("day") == cohort_day).select("user_id").distinct()
    )
    return daily_activity.join(cohort, "user_id", "left_semi").select(
        *daily_activity.columns
    )


def user_days(activity: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, day)`` pairs with activity."""
    return (
        filter_valid_events(activity)
        .select("user_id", to_calendar_date().alias("day"))
        .distinct()
    )


def with_adjacent_days(daily_activity: DataFrame) -> DataFrame:
    """Add ``first_day``, ``previous_day`` and ``next_day``. The input must be unique by user and day."""
    return daily_activity.withColumns(
        {
            "first_day": F.min("day").over(user_day_window()),
            "previous_day": F.lag("day").over(user_day_window()),
            "next_day": F.lead("day").over(user_day_window()),
        }
    )


def visits(activity: DataFrame) -> DataFrame:
    """Return each active ``(user_id, day)`` with the user's first, previous and next active day."""
    return with_adjacent_days(user_days(activity))


def get_latest_daily_plans(activity: DataFrame) -> DataFrame:
    """Return the ``plan`` of the latest event for each active ``(user_id, day)``.

    Ties are broken by the greatest plan value, with nulls sorting lowest.
    """
    # Aggregating a string value requires a sort, so first reduce the events to one row per plan with a hash aggregate.
    latest = (
        filter_valid_events(activity)
        .groupBy("user_id", to_calendar_date().alias("day"), "plan")
        .agg(F.max("ts").alias("ts"))
    )
    return latest.groupBy("user_id", "day").agg(
        F.max(F.struct("ts", "plan"))["plan"].alias("plan")
    )

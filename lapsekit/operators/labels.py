"""Churn labels: for each active user-day, whether the user failed to return within the churn horizon."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date, is_between_dates, is_on_or_before
from lapsekit.operators.activity import (
    filter_valid_events,
    get_latest_daily_plans,
    visits,
    with_adjacent_days,
)
from lapsekit.spec import ChurnSpec

LABEL_KEY = ("day", "user_id")
LABEL_COLUMNS = (*LABEL_KEY, "first_day", "churned", "plan")


def churned(spec: ChurnSpec, next_day_column: str = "next_day") -> Column:
    """Return 1 if the next active day is null or at least ``spec.horizon_days`` after ``day``, otherwise 0."""
    return F.when(F.datediff(next_day_column, "day") < spec.horizon_days, 0).otherwise(
        1
    )


def is_in_label_range(spec: ChurnSpec, day_column: str = "day") -> Column:
    """Return a predicate for days within the label date range.

    Apply it after window functions, since days outside the range still count as history and as return visits.
    """
    return F.col(day_column).between(spec.start, spec.last_day)


def _filter_to_label_horizon(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    return activity.filter(is_on_or_before(spec.last_day + spec.grace))


def build_visit_labels(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Build the label panel without plans: ``day, user_id, first_day, churned``."""
    active_days = visits(_filter_to_label_horizon(activity, spec)).filter(
        is_in_label_range(spec)
    )
    return active_days.select(*LABEL_KEY, "first_day", churned(spec).alias("churned"))


def build_label_panel(daily_plans: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Build the label panel from ``get_latest_daily_plans`` output, which must include each user's full history."""
    return (
        with_adjacent_days(daily_plans)
        .filter(is_in_label_range(spec))
        .withColumn("churned", churned(spec))
        .select(*LABEL_COLUMNS)
    )


def churn_labels(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Build the label panel: ``day, user_id, first_day, churned, plan`` for every active user-day in the range."""
    return build_label_panel(
        get_latest_daily_plans(_filter_to_label_horizon(activity, spec)), spec
    )


def build_churn_labels_for_day(
    activity: DataFrame, day: date, spec: ChurnSpec
) -> DataFrame:
    """Build the label panel for a single day, shuffling one row per user instead of one per user-day."""
    history = filter_valid_events(
        _filter_to_label_horizon(activity, spec.between(day, day))
    )
    first_and_next_days = history.groupBy("user_id").agg(
        F.min(to_calendar_date()).alias("first_day"),
        F.min(F.when(to_calendar_date() > day, to_calendar_date())).alias("next_day"),
    )
    cohort = get_latest_daily_plans(activity.filter(is_between_dates(day, day)))
    return (
        cohort.join(first_and_next_days, "user_id")
        .withColumn("churned", churned(spec))
        .select(*LABEL_COLUMNS)
    )


def with_label_complete(labels: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Add ``label_complete``, which is true if the day's full churn horizon has been observed."""
    return labels.withColumn("label_complete", F.col("day") <= spec.last_settled_day)

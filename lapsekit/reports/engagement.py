"""Active users, retention and growth.

Counting distinct users in overlapping periods usually requires exploding each user into every period. These reports use
the gaps between visits instead: a visit is the user's first in a period if and only if the previous one precedes the
period. A histogram of visits by day and gap, whose size depends only on the calendar, thus gives exact counts for all.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.times import is_between_dates, is_on_or_before
from lapsekit.operators.activity import visits
from lapsekit.operators.calendar import (
    build_date_spine,
    cross_join_values,
    build_periods,
)
from lapsekit.operators.labels import is_in_label_range
from lapsekit.spec import ChurnSpec


def _filter_to_periods(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Filter activity to the date range covered by the calendar's periods."""
    max_period = timedelta(days=max(spec.period_lengths))
    return activity.filter(
        is_between_dates(spec.start - max_period, spec.last_day + max_period)
    )


def _period_totals(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Count ``users``, ``user_days`` and users ``retained`` from the prior period, per ``(first_day, period_days)``."""
    gap = F.least(
        F.datediff("day", "previous_day"), F.lit(2 * max(spec.period_lengths))
    )
    histogram = (
        visits(_filter_to_periods(activity, spec))
        .groupBy("day", gap.alias("gap"))
        .agg(F.count("*").alias("n"))
    )

    n_visits = F.col("n")
    gap = F.col("gap")
    offset = F.col("position")
    period_days = F.col("period_days")
    exploded = cross_join_values(histogram, period_days=spec.period_lengths)
    exploded = exploded.withColumn(
        "position", F.explode(F.sequence(F.lit(0), period_days - 1))
    )
    return exploded.groupBy(
        F.date_sub("day", offset).alias("first_day"), "period_days"
    ).agg(
        F.sum(F.when(gap > offset, n_visits)).alias("users"),
        F.sum(n_visits).alias("user_days"),
        F.sum(F.when((gap > offset) & (gap <= offset + period_days), n_visits)).alias(
            "retained"
        ),
    )


def active_users_by_period(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compute exact ``active_users`` and ``active_user_days`` for each ``day`` and ``period_id`` in the calendar."""
    calendar = build_periods(activity.sparkSession, spec)
    period_counts = calendar.join(
        _period_totals(activity, spec), ["first_day", "period_days"], "left"
    ).fillna(0)
    return period_counts.selectExpr(
        "day", "period_id", "users AS active_users", "user_days AS active_user_days"
    )


def period_retention(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compute retention from the period before each day to the period starting on that day.

    Returns ``day, period_days, users_before, users_after, retained, retention, complete``.
    """
    max_period = timedelta(days=max(spec.period_lengths))
    date_spine = build_date_spine(
        activity.sparkSession, spec.start - max_period, spec.end
    )
    totals = _period_totals(activity, spec).withColumnRenamed("first_day", "day")
    dense_totals = (
        cross_join_values(date_spine, period_days=spec.period_lengths)
        .join(totals, ["day", "period_days"], "left")
        .fillna(0)
    )

    period_days = F.col("period_days")
    period_window = Window.partitionBy("period_days").orderBy("day")
    lagged_users = [
        F.when(period_days == days, F.lag("users", days).over(period_window))
        for days in spec.period_lengths
    ]
    return (
        dense_totals.withColumn("users_before", F.coalesce(*lagged_users))
        .filter(is_in_label_range(spec))
        .select(
            "day",
            "period_days",
            "users_before",
            F.col("users").alias("users_after"),
            "retained",
            F.try_divide("retained", "users_before").alias("retention"),
            (F.date_add("day", period_days - 1) <= spec.last_observed_day).alias(
                "complete"
            ),
        )
    )


def growth_accounting(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compute daily changes in the live user base: ``day, n_new, n_continuing, n_resurrected, n_lapsed, n_live``.

    A user counts as live from each visit until their next one, or until they lapse after a full churn horizon.
    """
    horizon = spec.horizon_days
    gap = F.datediff("day", "previous_day")
    visit_type = (
        F.when(gap.isNull(), "new")
        .when(gap < horizon, "continuing")
        .otherwise("resurrected")
    )
    live_days = F.least(F.datediff("next_day", "day"), F.lit(horizon))
    histogram = (
        visits(activity.filter(is_on_or_before(spec.last_day)))
        .filter(F.col("day") >= spec.start - timedelta(days=horizon))
        .groupBy("day", visit_type.alias("kind"), live_days.alias("stay"))
        .agg(F.count("*").alias("n"))
    )

    days_since_visit = F.col("age")
    live_days = F.col("stay")
    conditions = {
        f"n_{visit_type}": (days_since_visit == 0) & (F.col("kind") == visit_type)
        for visit_type in ("new", "continuing", "resurrected")
    }
    conditions |= {
        "n_lapsed": (days_since_visit == horizon) & (live_days == horizon),
        "n_live": days_since_visit < live_days,
    }
    totals = (
        histogram.withColumn("age", F.explode(F.sequence(F.lit(0), live_days)))
        .groupBy(F.date_add("day", days_since_visit).alias("day"))
        .agg(
            *[
                F.sum(F.when(condition, F.col("n"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return (
        build_date_spine(activity.sparkSession, spec.start, spec.end)
        .join(totals, "day", "left")
        .fillna(0)
    )


def cohort_retention(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compute retention for weekly cohorts of new users, by weeks since each user's first active day.

    Returns ``cohort_week, week_no, n_users, cohort_size, retention``.
    """
    new_user_visits = visits(
        activity.filter(is_on_or_before(spec.last_observed_day))
    ).filter(is_in_label_range(spec, "first_day"))
    user_weeks = new_user_visits.selectExpr(
        "user_id",
        "trunc(first_day, 'week') AS cohort_week",
        "CAST(datediff(day, first_day) DIV 7 AS INT) AS week_no",
    )
    weekly_counts = (
        user_weeks.distinct()
        .groupBy("cohort_week", "week_no")
        .agg(F.count("*").alias("n_users"))
    )
    # Every user is active in week 0, so the maximum weekly count equals the cohort size.
    cohort_counts = weekly_counts.withColumn(
        "cohort_size", F.max("n_users").over(Window.partitionBy("cohort_week"))
    )
    return cohort_counts.withColumn(
        "retention", F.col("n_users") / F.col("cohort_size")
    )

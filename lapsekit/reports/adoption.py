"""Action adoption among new users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date
from lapsekit.operators.calendar import cross_join_values
from lapsekit.operators.event_time import get_early_events, newcomers
from lapsekit.spec import ChurnSpec


def action_adoption(
    events: DataFrame, spec: ChurnSpec, window_days: int = 28
) -> DataFrame:
    """Compute adopter counts and time to adoption within users' first ``window_days``, by monthly cohort and action.

    Returns ``cohort_month, action, n_users, n_adopters, median_seconds, p90_seconds``. The percentiles are exact. They
    are computed from a histogram with at most one row per second of the window, regardless of cohort size.
    """
    new_users = newcomers(events, spec)
    cohort_month = F.trunc(to_calendar_date("first_ts"), "month").alias("cohort_month")
    group_keys = ["cohort_month", "action"]
    early_events = get_early_events(events, new_users, spec, [window_days])
    delays = early_events.groupBy("user_id", cohort_month, "action").agg(
        F.min("delay").alias("delay")
    )
    histogram = delays.groupBy(*group_keys, "delay").agg(F.count("*").alias("n"))
    group_window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("n").over(group_window.orderBy("delay")),
            "total": F.sum("n").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("delay"))
        )

    adopters = cumulative_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_adopters"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )
    cohorts = cross_join_values(
        new_users.groupBy(cohort_month).agg(F.count("*").alias("n_users")),
        action=spec.actions,
    )
    return cohorts.join(adopters, group_keys, "left").fillna(0, subset=["n_adopters"])

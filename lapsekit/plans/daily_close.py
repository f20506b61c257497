"""Daily close job: finalize a day's labels once its horizon has passed, using only the data received by then."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date, is_between_dates
from lapsekit.operators.activity import filter_valid_events
from lapsekit.operators.labels import LABEL_KEY, is_in_label_range
from lapsekit.sinks.table import Table
from lapsekit.spec import ChurnSpec


def labels_at_close(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compute each label in the date range as of the last day of its horizon.

    ``activity`` must have a ``received`` column, which is null for rows that were always available.
    Returns ``day, user_id, churned, closed_on``.
    """
    valid_events = filter_valid_events(activity).filter(
        is_between_dates(spec.start, spec.last_day + spec.grace)
    )
    known_on = F.min(F.greatest(to_calendar_date("received"), to_calendar_date()))
    active_days = valid_events.groupBy("user_id", to_calendar_date().alias("day")).agg(
        known_on.alias("known_on")
    )

    closed_on = F.date_add("day", spec.grace.days)
    has_returned = F.lit(False)
    if spec.grace:
        horizon_window = (
            Window.partitionBy("user_id")
            .orderBy(F.unix_date("day"))
            .rangeBetween(1, spec.grace.days)
        )
        has_returned = F.min("known_on").over(horizon_window) <= closed_on
    labels = active_days.withColumns(
        {"churned": F.when(has_returned, 0).otherwise(1), "closed_on": closed_on}
    )
    return labels.filter(
        is_in_label_range(spec) & (F.col("known_on") <= closed_on)
    ).select(*LABEL_KEY, "churned", "closed_on")


def close_days(
    table: Table, activity: DataFrame, first_run: date, today: date, spec: ChurnSpec
) -> list[date]:
    """Process all pending runs from ``first_run`` through ``today`` and return the newly closed days.

    Missed runs are backfilled in one pass, producing the same rows as if each had run on time. ``table`` is
    partitioned by day, and closed partitions are never overwritten.
    """
    due_days = spec.between(first_run - spec.grace, today - spec.grace).days
    closed_partitions = table.finished([day] for day in due_days)
    pending_days = [day for day in due_days if (day,) not in closed_partitions]
    if pending_days:
        labels = labels_at_close(
            activity, spec.between(pending_days[0], pending_days[-1])
        )
        table.replace_partitions(
            labels.filter(F.col("day").isin(pending_days)),
            [[day] for day in pending_days],
        )
    return pending_days

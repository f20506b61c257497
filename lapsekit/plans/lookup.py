"""Single-day lookups on the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lapsekit.plans.warehouse import Warehouse


def labelled_events_on(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the events on ``day`` joined to their labels: ``action, user_id, ts, plan, first_day, churned``.

    The label is null for null user IDs and for users who were inactive that day. Only that day's partition of each
    table is read. A hot user key and null IDs skew the join; adaptive query execution splits the skewed partitions.
    """
    events, labels = (
        table.read(days=(day, day)) for table in (warehouse.events, warehouse.labels)
    )
    labelled_events = events.join(
        labels.select("user_id", "first_day", "churned"), "user_id", "left"
    )
    return labelled_events.select(
        "action", "user_id", "ts", "plan", "first_day", "churned"
    )

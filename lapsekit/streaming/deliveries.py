"""Streaming jobs on the raw feed. Redeliveries are deduplicated regardless of how often or how late they arrive."""

from __future__ import annotations

from datetime import date, timedelta
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date, truncate_to_hour, start_of_day
from lapsekit.operators.calendar import cross_join_values
from lapsekit.operators.summary import daily_summary
from lapsekit.plans.ingest import DeliveryStore
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import by_month
from lapsekit.sinks.table import DailyTable
from lapsekit.sources.feed import ACCEPTED, accepted_rows
from lapsekit.streaming.job import StreamJob


class FeedRouting(StreamJob):
    """Routes each delivery to its action's output or to quarantine, using the same tables as batch ingestion."""

    @property
    def inbox(self) -> DeliveryStore:
        return DeliveryStore(self.spark, self.target)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.inbox.ingest(batch_df, self.spec)

    def read(self) -> DataFrame:
        """Return counts of the stored deliveries: ``destination, received_day, n_deliveries, n_late``."""
        destination = F.when(F.col("status") == ACCEPTED, F.col("action")).otherwise(
            "quarantine"
        )
        outcomes = self.inbox.outcomes()
        grouped = outcomes.groupBy(
            destination.alias("destination"),
            to_calendar_date("received").alias("received_day"),
        )
        return grouped.agg(
            F.count("*").alias("n_deliveries"),
            F.count_if(to_calendar_date() < to_calendar_date("received")).alias(
                "n_late"
            ),
        )


class DeliveryCounts(StreamJob):
    """Base class for jobs that count valid deliveries.

    Duplicates have the same receipt time, so each batch is deduplicated against the stored deliveries for its receipt
    dates only. The streaming query itself is stateless, so deduplication has no lateness limit.
    """

    def transform(self, stream: DataFrame) -> DataFrame:
        return accepted_rows(stream, self.spec.actions).drop("plan")

    def _first_copies(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        dedup_table = DailyTable(
            self.spark, f"{self.target}/deliveries", "received", sort_by=["delivery_id"]
        )
        return dedup_table.admit(deliveries, ["delivery_id"], batch_id)


class HourlyActionCounts(DeliveryCounts):
    """Maintains ``action, hour_start, n_events, n_users`` for deliveries received within ``allowance`` of event time.

    Lateness is measured using each delivery's receipt time, so replaying a backlog in any order gives the same counts.
    """

    allowance = timedelta(hours=48)

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.target}/hourly_counts", ["action", "hour_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        ts = F.col("ts")
        return (
            super()
            .transform(stream)
            .filter(F.col("received").between(ts, ts + self.allowance))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self._first_copies(batch_df, batch_id).select(
            "action", truncate_to_hour().alias("hour_start"), "user_id"
        )
        user_hours = DailyTable(
            self.spark, f"{self.target}/user_hours", "hour_start", sort_by=["user_id"]
        )
        new_user_hours = user_hours.admit(events, events.columns, batch_id).withColumn(
            "is_user", F.lit(True)
        )
        grouped = (
            events.withColumn("is_user", F.lit(False))
            .unionByName(new_user_hours)
            .groupBy(*self.table.key)
        )
        counts = grouped.agg(
            F.count_if(~F.col("is_user")).alias("n_events"),
            F.count_if("is_user").alias("n_users"),
        )
        self.table.merge(counts, {"n_events": add, "n_users": add}, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def final_hours(self, as_of: date) -> DataFrame:
        """Return the finalized hourly counts, assuming all deliveries received before ``as_of`` are processed."""
        return self.read().filter(
            F.col("hour_start") + (self.allowance + timedelta(hours=1))
            <= start_of_day(as_of)
        )


class LookbackCounts(DeliveryCounts):
    """Maintains ``day, user_id, action, n_events, last_ts`` over the ``lookback`` days before each day."""

    lookback = 7

    @property
    def table(self) -> KeyedTable:
        layout = [by_month("day")]
        return KeyedTable(
            self.spark,
            f"{self.target}/lookback_counts",
            ["day", "user_id", "action"],
            layout,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            cross_join_values(
                daily_summary(self._first_copies(batch_df, batch_id)),
                days_later=range(1, self.lookback + 1),
            )
            .groupBy(F.date_add("day", "days_later").alias("day"), "user_id", "action")
            .agg(F.sum("n_events").alias("n_events"), F.max("last_ts").alias("last_ts"))
        )
        self.table.merge(counts, {"n_events": add, "last_ts": F.greatest}, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

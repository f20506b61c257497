"""Streaming jobs for churn alerts and win-back detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date, is_between_dates, is_on_or_before
from lapsekit.operators.activity import filter_activity_events, filter_valid_events
from lapsekit.operators.calendar import build_date_spine
from lapsekit.operators.labels import is_in_label_range
from lapsekit.operators.spells import day_spans, merge_spans
from lapsekit.session import cached
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import by_month, by_user
from lapsekit.sinks.table import Table
from lapsekit.sources.feed import accepted_rows
from lapsekit.streaming.job import StreamJob


class ChurnAlerts(StreamJob):
    """Maintains an alert ``user_id, last_active_day, due_day`` for each active day followed by a horizon of inactivity.

    Reads the event stream and stores each user's activity spells; the end of each spell is a candidate alert. The
    event-time clock is the latest active day across all users, so alerts also fire for users who send no more events.
    A late event that extends or merges spells retracts the alert. Events after ``spec.observed_through`` are ignored.
    """

    @property
    def spells(self) -> KeyedTable:
        layout = [by_user(self.user_buckets), by_month("end_day")]
        return KeyedTable(
            self.spark,
            f"{self.target}/spells",
            ["user_id", "start_day", "end_day"],
            layout,
        )

    @property
    def alerts(self) -> KeyedTable:
        layout = [by_user(self.user_buckets)]
        return KeyedTable(
            self.spark, f"{self.target}/alerts", ["user_id", "last_active_day"], layout
        )

    @property
    def clock(self) -> date:
        """The date through whose start alerts have been raised, stored as the alerts table's batch ID."""
        return date.fromordinal(
            max(self.alerts.last_batch, self.spec.start.toordinal())
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_activity_events(stream, self.spec)
            .filter(is_between_dates(self.spec.start, self.spec.last_observed_day))
            .drop("plan")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(day_spans(batch_df)) as new_spans:
            existing_spells = self.spells.lookup(new_spans, "user_id")
            merged_spells = merge_spans(
                existing_spells.union(new_spans), self.spec
            ).select(new_spans.columns)
            self.spells.reconcile(existing_spells, merged_spells)

            existing_alerts = self.alerts.lookup(
                self._alerts_after(new_spans), "user_id"
            )
            self.alerts.reconcile(existing_alerts, self._due(merged_spells, self.clock))
            self.advance_to(new_spans.agg(F.max("end_day")).first()[0] or self.clock)

    def advance_to(self, as_of: date) -> None:
        """Advance the clock and raise the alerts due by the start of ``as_of``."""
        end_days = build_date_spine(
            self.spark, self.clock - self.spec.grace, as_of - self.spec.grace
        )
        self.alerts.upsert(
            self._due(self.spells.read(end_days.toDF("end_day")), as_of),
            batch=as_of.toordinal(),
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then advance the clock to the end of the last observed day."""
        super().catch_up(stream)
        self.advance_to(self.spec.last_observed_day + timedelta(days=1))
        return self.read()

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _alerts_after(self, spans: DataFrame) -> DataFrame:
        due_day = F.date_add("end_day", self.spec.horizon_days)
        return spans.select(
            "user_id",
            F.col("end_day").alias("last_active_day"),
            due_day.alias("due_day"),
        )

    def _due(self, spells: DataFrame, as_of: date) -> DataFrame:
        return self._alerts_after(
            spells.filter(is_in_label_range(self.spec, "end_day"))
        ).filter(F.col("due_day") <= as_of)


class Winbacks(StreamJob):
    """Maintains ``user_id, last_active_day, return_ts, days_away, kind`` for churned users who reappear in the feed.

    ``kind`` is ``winback`` for a true reactivation, and ``false_churn`` if a late delivery shows that the user returned
    within the horizon. Call ``watch`` before starting the job.
    """

    @property
    def churned(self) -> Table:
        return Table(self.spark, f"{self.target}/churned")

    @property
    def returns(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.target}/returns",
            ["user_id"],
            [by_user(self.user_buckets)],
        )

    def watch(self, activity: DataFrame) -> None:
        """Snapshot the users confirmed as churned by the last observed day. An existing snapshot is left unchanged."""
        observed = filter_valid_events(activity).filter(
            is_on_or_before(self.spec.last_observed_day)
        )
        last_active_days = observed.groupBy("user_id").agg(
            F.max(to_calendar_date()).alias("last_active_day")
        )
        self.churned.create_if_absent(
            last_active_days.filter(
                F.col("last_active_day") <= self.spec.last_settled_day
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            accepted_rows(stream, self.spec.activity_actions)
            .filter("ts <= received")
            .select("user_id", "ts")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        days_away = F.datediff(to_calendar_date("return_ts"), "last_active_day")
        kind = F.when(days_away >= self.spec.horizon_days, "winback").otherwise(
            "false_churn"
        )
        batch_returns = (
            batch_df.groupBy("user_id", to_calendar_date().alias("day"))
            .agg(F.min("ts").alias("ts"))
            .join(self.churned.read(), "user_id")
            .filter("day > last_active_day")
            .groupBy("user_id", "last_active_day")
            .agg(F.min("ts").alias("return_ts"))
            .withColumns({"days_away": days_away, "kind": kind})
        )
        with cached(batch_returns):
            existing = self.returns.lookup(batch_returns, "user_id").selectExpr(
                "user_id", "return_ts AS known_ts"
            )
            updates = batch_returns.join(existing, "user_id", "left").filter(
                "known_ts IS NULL OR return_ts < known_ts"
            )
            self.returns.upsert(updates.drop("known_ts"), batch_id)

    def read(self) -> DataFrame:
        return self.returns.read()

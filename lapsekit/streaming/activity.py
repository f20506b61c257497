"""Streaming jobs that consume events from the action tables."""

from __future__ import annotations

from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.moments import (
    EPOCH_SECONDS_SCALE,
    cast_to_decimal,
    time_mean,
    time_variance,
)
from lapsekit.functions.times import to_calendar_date
from lapsekit.operators.activity import (
    ACTIVITY_KEY,
    filter_activity_events,
    filter_valid_events,
    deduplicate_activity,
)
from lapsekit.session import cached
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import by_user
from lapsekit.sinks.table import DailyTable
from lapsekit.streaming.job import StreamJob


class ActivityLog(StreamJob):
    """Maintains a deduplicated table of ``(user_id, ts, plan)``.

    Duplicates can arrive arbitrarily far apart, so streaming state would grow as large as the table. Instead, each
    batch is deduplicated against the day partitions that it touches.
    """

    @property
    def table(self) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.target}/activity", "ts", sort_by=["user_id", "ts"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_activity_events(stream, self.spec)

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.table.append_missing(
            deduplicate_activity(df),
            ACTIVITY_KEY,
            self.table.on(self.table.days_of(df)),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyActiveUsers(StreamJob):
    """Maintains ``day, active_users, new_users``. A late event can move a user's first active day earlier.

    Each batch's user-days are deduplicated against the matching day partitions, so the stream itself is stateless.
    """

    @property
    def user_days(self) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.target}/user_days", "day", sort_by=["user_id"]
        )

    @property
    def counts(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.target}/daily_users", ["day"])

    @property
    def starts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.target}/first_days",
            ["user_id"],
            [by_user(self.user_buckets)],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(filter_activity_events(stream, self.spec)).select(
            "user_id", to_calendar_date().alias("day")
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        df = self.user_days.admit(df, df.columns, batch_id)
        first_days = df.groupBy("user_id").agg(F.min("day").alias("first_day"))
        existing = self.starts.lookup(first_days, "user_id").withColumnRenamed(
            "first_day", "former_day"
        )
        updates = first_days.join(existing, "user_id", "left").filter(
            "former_day IS NULL OR first_day < former_day"
        )
        with cached(updates):
            # Merge the counts first: a replay must still see the previous first days used to compute the deltas.
            self.counts.merge(
                self._changes(df, updates),
                {"active_users": add, "new_users": add},
                batch_id,
            )
            self.starts.upsert(updates.drop("former_day"), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _changes(new_user_days: DataFrame, updates: DataFrame) -> DataFrame:
        """Compute daily count deltas from new user-days and from ``updates`` to users' first active days."""
        active_user_deltas = new_user_days.selectExpr(
            "day", "1 AS active_users", "0 AS new_users"
        )
        new_user_deltas = updates.selectExpr(
            "stack(2, first_day, 0, 1, former_day, 0, -1) AS (day, active_users, new_users)"
        )
        by_day = (
            active_user_deltas.union(new_user_deltas)
            .filter("day IS NOT NULL")
            .groupBy("day")
        )
        return by_day.agg(
            F.sum("active_users").alias("active_users"),
            F.sum("new_users").alias("new_users"),
        )


class FeatureState(StreamJob):
    """Maintains ``user_id, action, n_events, last_ts, time_mean, time_variance``, aggregated over all history."""

    keeps_state = True

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.target}/features", ["user_id", "action"])

    def transform(self, stream: DataFrame) -> DataFrame:
        events = filter_valid_events(stream).withColumn("day", to_calendar_date())
        events = events.withColumn(
            "seconds",
            F.expr(
                cast_to_decimal(
                    f"{EPOCH_SECONDS_SCALE.of_day} + {EPOCH_SECONDS_SCALE.of_clock}"
                )
            ),
        )
        return events.groupBy("user_id", "action").agg(
            F.count("*").alias("n_events"),
            F.max("ts").alias("last_ts"),
            F.expr(time_mean("count(*)", "sum(seconds)")).alias("time_mean"),
            F.expr(
                time_variance("count(*)", "sum(seconds)", "sum(seconds * seconds)")
            ).alias("time_variance"),
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.table.upsert(df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

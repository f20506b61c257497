"""Idempotent ingestion: each delivery is stored exactly once, regardless of redeliveries or job retries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.moments import get_time_scale
from lapsekit.operators.summary import SUMMARY_KEY, as_summary, aggregate_summary
from lapsekit.session import cached, map_concurrently
from lapsekit.sinks.files import FileSystemClient, CommitLog
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import DEFAULT_BUCKETS, by_month, by_user
from lapsekit.sinks.table import DailyTable
from lapsekit.sources.feed import (
    ACCEPTED,
    rejected_rows,
    valid_deliveries,
    align_id_type,
)
from lapsekit.spec import ChurnSpec


@dataclass(frozen=True)
class DeliveryStore:
    """Stores valid deliveries as typed rows partitioned by action, and quarantines invalid ones as raw rows.

    Duplicates of a delivery share the same received timestamp, so a feed is deduplicated only against the date
    partitions it covers. Accepted deliveries are tagged with a batch ID so downstream jobs can read incrementally.
    """

    spark: SparkSession
    root: str

    @property
    def accepted(self) -> DailyTable:
        return DailyTable(
            self.spark,
            f"{self.root}/accepted",
            "received",
            ["delivery_id"],
            partition_by=["action"],
        )

    @property
    def quarantine(self) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.root}/quarantine", "received", ["delivery_id"]
        )

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch. Batch IDs start at 1."""
        return self._batches.version

    @property
    def _batches(self) -> CommitLog:
        return CommitLog(
            FileSystemClient(self.spark, self.root), f"{self.root}/_batches"
        )

    def ingest(self, feed: DataFrame, spec: ChurnSpec) -> None:
        """Validate ``feed`` and append new deliveries. Rows from an interrupted batch are committed with the next."""
        accepted = valid_deliveries(feed, spec.actions).withColumn(
            "batch", F.lit(self.last_batch + 1).cast("long")
        )
        writes = [
            (self.accepted, accepted),
            (self.quarantine, rejected_rows(feed, spec.actions).distinct()),
        ]
        days = self.accepted.days_of(feed)
        map_concurrently(
            self.spark,
            lambda pair: pair[0].append_missing(
                pair[1], ["delivery_id"], pair[0].on(days)
            ),
            writes,
        )
        self._batches.record({"days": days})

    def arrivals(self, after_batch: int, end_batch: int) -> DataFrame:
        """Return the accepted deliveries from ``after_batch`` (exclusive) to ``end_batch`` (inclusive)."""
        days = {
            day
            for batch_id in range(max(after_batch, 0), end_batch)
            for day in self._batches.read(batch_id + 1)["days"]
        }
        return (
            self.accepted.read_days(sorted(days))
            .filter(F.col("batch").between(after_batch + 1, end_batch))
            .drop("batch")
        )

    def outcomes(self) -> DataFrame:
        """Return all stored deliveries: ``delivery_id, received, status, action, user_id, ts, plan``."""
        accepted = self.accepted.read().withColumn("status", F.lit(ACCEPTED))
        rejected = self.quarantine.read().withColumnRenamed("reason", "status")
        deliveries = accepted.unionByName(rejected, allowMissingColumns=True)
        return deliveries.select(
            "delivery_id", "received", "status", "action", "user_id", "ts", "plan"
        )


@dataclass(frozen=True)
class SummaryStore:
    """A daily summary table and the delivery store whose batches are merged into it."""

    spark: SparkSession
    root: str
    user_buckets: int = DEFAULT_BUCKETS

    @property
    def summary(self) -> KeyedTable:
        layout = [by_user(self.user_buckets), by_month("day")]
        return KeyedTable(
            self.spark, f"{self.root}/summary", ["user_id", "day", "action"], layout
        )

    @property
    def inbox(self) -> DeliveryStore:
        return DeliveryStore(self.spark, self.root)

    def reset(self, events: DataFrame, spec: ChurnSpec) -> None:
        """Rebuild the summary from the action tables. Stored deliveries are merged again with the next batch."""
        self.summary.replace(
            aggregate_summary(as_summary(events), get_time_scale(spec.compat))
        )

    def seed(self, events: DataFrame, spec: ChurnSpec) -> None:
        """Initialize the summary from the action tables if it does not exist."""
        if not self.summary.exists():
            self.reset(events, spec)

    def ingest(self, feed: DataFrame, spec: ChurnSpec) -> None:
        """Store new deliveries from ``feed``. Fails before writing if its IDs are incompatible with the summary."""
        if self.summary.exists():
            align_id_type(self.summary.nothing(), valid_deliveries(feed, spec.actions))
        self.inbox.ingest(feed, spec)

    def merge(self, feed: DataFrame, spec: ChurnSpec) -> None:
        """Store new deliveries from ``feed`` and merge the valid ones into the summary."""
        self.ingest(feed, spec)
        self.catch_up(spec)

    def catch_up(self, spec: ChurnSpec) -> None:
        """Merge pending batches into the summary. The data and the batch ID are committed atomically."""
        merged_batch = max(self.summary.last_batch, 0)
        latest_batch = self.inbox.last_batch
        if merged_batch < latest_batch:
            new_rows = as_summary(
                align_id_type(
                    self.summary.nothing(),
                    self.inbox.arrivals(merged_batch, latest_batch),
                )
            )
            with cached(
                aggregate_summary(new_rows, get_time_scale(spec.compat))
            ) as updates:
                combined = self.summary.read(updates.select(*SUMMARY_KEY)).unionByName(
                    updates
                )
                self.summary.upsert(
                    aggregate_summary(combined, get_time_scale(spec.compat)),
                    latest_batch,
                )

    def merged_after(self, batch_id: int) -> DataFrame:
        """Return the events merged into the summary after ``batch_id``: ``user_id, action, ts, plan``."""
        empty_df = self.summary.nothing().selectExpr(
            "user_id", "action", "last_ts AS ts", "plan"
        )
        if self.summary.last_batch <= max(batch_id, 0):
            return empty_df
        return align_id_type(
            empty_df, self.inbox.arrivals(batch_id, self.summary.last_batch)
        ).select(empty_df.columns)

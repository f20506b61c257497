"""Warehouse table definitions and error handling for job steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators.features import FAMILIES
from lapsekit.plans.ingest import SummaryStore
from lapsekit.session import (
    NARROW_ROW_SETTINGS,
    map_concurrently,
    in_small_tasks,
    small_task_session,
)
from lapsekit.sinks.clustered import ClusteredTable
from lapsekit.sinks.files import FileSystemClient, CommitLog
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import DEFAULT_BUCKETS
from lapsekit.sinks.table import DailyTable, Table

log = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """Raised when a job step fails. The message names the step, and the original exception is chained as the cause."""


@contextmanager
def step(name: str) -> Iterator[None]:
    """Run a block as a named job step, logging progress and wrapping failures in ``StepFailedError``."""
    log.info("starting %s", name)
    try:
        yield
    except StepFailedError:
        raise
    except Exception as error:
        raise StepFailedError(f"failed to write {name}") from error
    log.info("finished %s", name)


def run_steps_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], None]]
) -> None:
    """Run independent named steps concurrently."""

    def run_step(name: str) -> None:
        with step(name):
            steps[name]()

    map_concurrently(spark, run_step, steps)


@dataclass(frozen=True)
class Warehouse:
    """The output tables of a build, each in its own directory under ``root``."""

    spark: SparkSession
    root: str
    user_buckets: int = DEFAULT_BUCKETS

    @property
    def events(self) -> ClusteredTable:
        """Copies of the action tables, clustered for lookups."""
        return ClusteredTable(self.spark, self._path("events"), "ts", self.user_buckets)

    @property
    def history(self) -> SummaryStore:
        """The ingested deliveries and the daily summary of all events, used for incremental refreshes."""
        return SummaryStore(self.spark, self.root.rstrip("/"), self.user_buckets)

    @property
    def rollup(self) -> Table:
        return Table(self.spark, self._path("rollup"))

    @property
    def activity(self) -> DailyTable:
        return DailyTable(
            self.spark, self._path("activity"), "ts", sort_by=["user_id", "ts"]
        )

    @property
    def first_seen(self) -> Table:
        return Table(self.spark, self._path("first_seen"))

    @property
    def active_days(self) -> ClusteredTable:
        return ClusteredTable(
            self.spark, self._path("active_days"), "day", buckets=self.user_buckets
        )

    @property
    def daily_labels(self) -> Table:
        """Labels partitioned by day, so each day can be written and read independently."""
        return Table(
            self.spark,
            self._path("daily_labels"),
            partition_by=["day"],
            sort_by=["user_id"],
        )

    @property
    def labels(self) -> ClusteredTable:
        """The label panel that all feature jobs read."""
        return ClusteredTable(
            self.spark,
            self._path("labels"),
            "day",
            buckets=self.user_buckets,
            settings=NARROW_ROW_SETTINGS,
        )

    @property
    def anchors(self) -> ClusteredTable:
        """The label panel, configured so each task scans only a few files regardless of the total file count."""
        return replace(
            self, spark=small_task_session(self.spark, NARROW_ROW_SETTINGS)
        ).labels

    @property
    def closed_labels(self) -> Table:
        """Labels finalized by the daily job, partitioned by day."""
        return Table(
            self.spark,
            self._path("closed_labels"),
            partition_by=["day"],
            sort_by=["user_id"],
        )

    @property
    def feature_matrix(self) -> Table:
        """The wide training table."""
        return Table(self.spark, self._path("feature_matrix"))

    def features(self, family: str, settings: Mapping[str, str] | None = None) -> Table:
        """Return a feature family's table, with one partition per output. ``settings`` control the write task size."""
        partition_by = ["action"] if family == "last" else ["action", "lookback"]
        return Table(
            self.spark,
            self._path(f"features_{family}"),
            partition_by,
            settings=settings,
        )

    def user_tables(self) -> dict[str, Table | KeyedTable]:
        """Return all existing tables that contain user-level data, keyed by name."""
        delivery_store = self.history.inbox
        label_tables = [self.daily_labels, self.labels, self.closed_labels]
        event_tables = [
            self.events,
            delivery_store.accepted,
            delivery_store.quarantine,
            self.activity,
            self.first_seen,
            self.active_days,
        ]
        tables = [
            *event_tables,
            self.history.summary,
            *label_tables,
            self.feature_matrix,
            *map(self.features, FAMILIES),
        ]
        return {
            table.path.rpartition("/")[2]: table for table in tables if table.exists()
        }

    def ledger(self, name: str) -> CommitLog:
        """Return the named commit log, which stores job metadata alongside the tables."""
        return CommitLog(
            FileSystemClient(self.spark, self.root), self._path(f"_{name}")
        )

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a wide ``df`` to temporary Parquet files in small tasks, for reuse by column-pruned reads."""
        with FileSystemClient(self.spark, self.root).temporary_folder(
            self.root.rstrip("/"), "staged"
        ) as staging_dir:
            with in_small_tasks(df) as wide_df:
                wide_df.write.parquet(staging_dir)
            yield self.spark.read.schema(df.schema).parquet(staging_dir)

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

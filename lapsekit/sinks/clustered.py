"""A table layout that uses partitioning and sorting in place of indexes on user and time."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsekit.functions.times import to_calendar_date
from lapsekit.operators.calendar import build_date_spine
from lapsekit.session import in_small_tasks
from lapsekit.sinks.layout import (
    DEFAULT_BUCKETS,
    PartitionField,
    by_day,
    by_month,
    by_user,
    collect_partition_values,
)
from lapsekit.sinks.table import Table


class ClusteredTable(Table):
    """A table stored as two copies: ``access=day`` is partitioned by day, and ``access=user`` by user hash bucket.

    Time lookups read only the matching day partitions. User lookups read a single bucket, sorted by user and time so
    that Parquet can skip unrelated row groups and pages. The partition count is days plus buckets rather than days
    times buckets, so both can be fine-grained. A bucket skewed by one account is written by multiple tasks. Writes use
    small tasks, whose size can be tuned through ``settings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str,
        buckets: int = DEFAULT_BUCKETS,
        settings: Mapping[str, str] | None = None,
    ):
        super().__init__(
            spark,
            path,
            ["access", "part"],
            sort_by=["user_id", time_column],
            settings=settings,
        )
        self._time_column = time_column
        self._buckets = buckets

    def replace(
        self, df: DataFrame, partitions: Iterable[Sequence] = (), **note: str | int
    ) -> None:
        """Overwrite the entire table with ``df``. Rows with a null user ID or timestamp are kept."""
        super().replace(df, partitions, buckets=self._buckets, **note)

    def read(
        self, user_id: int | str | None = None, days: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by ``user_id``, an inclusive ``(first, last)`` range of ``days``, or both."""
        if user_id is not None:
            user_id_lit = F.lit(user_id).cast(
                StructType.fromJson(self._state()["schema"])["user_id"].dataType
            )
            lookup_df = self.spark.range(1, numPartitions=1).select(
                user_id_lit.alias("user_id")
            )
            (bucket,) = lookup_df.selectExpr(
                by_user(self.note["buckets"]).value
            ).first()
            df = self._read([f"access=user/part={bucket}"]).filter(
                F.col("user_id") == user_id_lit
            )
        elif days is not None:
            first_day, last_day = days
            df = self.read_days_of(
                build_date_spine(
                    self.spark, first_day, last_day + timedelta(days=1)
                ).toDF(self._time_column)
            )
        else:
            df = self._read(["access=user"])
        return (
            df
            if days is None
            else df.filter(to_calendar_date(self._time_column).between(*days))
        )

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the day partitions for the dates in ``df``. Other partitions are neither listed nor opened."""
        day_field = by_day(self._time_column)
        lookup_df = df.select(self._time_column)
        days = collect_partition_values(lookup_df, [day_field])[day_field.name]
        return self._read(
            [f"access=day/part={day}" for day in days], changed=lookup_df.distinct()
        )

    def _placed(self, df: DataFrame, note: dict) -> DataFrame:
        day_expr = by_day(self._time_column).value
        bucket_expr = by_user(note["buckets"]).value
        return df.selectExpr(
            "*",
            f"stack(2, 'day', {day_expr}, 'user', string({bucket_expr})) AS (access, part)",
        )

    def _unplaced(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.partition_by)

    def _update_layout(self) -> list[PartitionField]:
        return [by_month(self._time_column)]

    def _write(
        self, df: DataFrame, mode: str, folder: str | None = None, **options: str
    ) -> None:
        with in_small_tasks(df, self.settings) as output_df:
            super()._write(output_df, mode, folder, **options)

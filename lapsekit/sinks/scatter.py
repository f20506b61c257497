"""Shuffle-free partitioned writes, for data where every task has rows for each of a few dozen partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lapsekit.session import in_small_tasks

_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size": str(256 * 2**10),
}


def write_without_shuffle(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    mode: str,
    settings: Mapping[str, str] | None = None,
    **options: str,
) -> None:
    """Write ``df`` as partitioned Parquet without shuffling or sorting by the partition columns.

    Each task keeps one writer open per output partition, and small row groups bound its memory use at any input size.
    If a task exceeds the concurrent writer limit, Spark sorts its remaining rows. Use ``settings`` to tune task size.
    """
    with in_small_tasks(
        df, {**_CONCURRENT_WRITER_SETTINGS, **(settings or {})}
    ) as output:
        output.write.mode(mode).options(
            **_PARQUET_BUFFER_OPTIONS, **options
        ).partitionBy(*partition_by).parquet(folder)

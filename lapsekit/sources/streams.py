"""Streaming file sources for the action tables and the feed. Each file added to a table's directory is read once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsekit.sources.action_tables import stack_actions, table_path, table_schema
from lapsekit.sources.feed import FEED_TABLE, feed_schema
from lapsekit.spec import ChurnSpec

BYTES_PER_BATCH = 64 * 2**30
"""Maximum bytes read from a table per micro-batch, unless ``files_per_batch`` is set."""


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Read one table as a stream with an explicit schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # A literal path must be a directory. A glob matching only this name also supports single-file tables.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(pattern)
    )


def stream_events(
    spark: SparkSession,
    data_dir: str,
    spec: ChurnSpec,
    actions: Sequence[str] | None = None,
    files_per_batch: int | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Stream the action tables in ``data_dir`` as one event log. ``actions`` defaults to all configured actions."""
    tables = {
        action: stream_table(
            spark,
            data_dir,
            action,
            table_schema(action, spec, id_type),
            files_per_batch,
        )
        for action in actions or spec.actions
    }
    return stack_actions(tables, spec)


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Read the raw feed as a stream."""
    return stream_table(
        spark, data_dir, FEED_TABLE, feed_schema(id_type), files_per_batch
    )

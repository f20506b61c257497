"""Read and validate the collector's raw feed. Each delivery is one event, and may be sent more than once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.times import parse_timestamp
from lapsekit.sources.action_tables import SourceError, table_path

FEED_TABLE = "action_feed"

ACCEPTED = "accepted"


def feed_schema(id_type: str = "bigint") -> str:
    return f"delivery_id bigint, received timestamp_ntz, action string, id {id_type}, time string, plan string"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed with its declared schema, inferring the ID type from the files."""
    path = table_path(data_dir, FEED_TABLE)
    return spark.read.schema(
        feed_schema(dict(spark.read.parquet(path).dtypes)["id"])
    ).parquet(path)


def align_id_type(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Cast ``deliveries.user_id`` to its type in ``events``. Rejects string/integer casts, which could alter IDs."""
    target_type, source_type = (
        dict(df.dtypes)["user_id"] for df in (events, deliveries)
    )
    if (target_type == "string") != (source_type == "string"):
        raise SourceError(
            f"id is {source_type} in {FEED_TABLE} but {target_type} in the action tables"
        )
    return deliveries.withColumn("user_id", F.col("user_id").cast(target_type))


def _parse_feed(feed: DataFrame) -> DataFrame:
    return feed.withColumnRenamed("id", "user_id").withColumn(
        "ts", parse_timestamp(F.col("time"))
    )


def _validation_rules(actions: Sequence[str]) -> dict[str, Column]:
    """Return the conditions a valid delivery must meet, in evaluation order and keyed by rejection reason."""
    return {
        "bad_action": F.col("action").isNotNull() & F.col("action").isin(*actions),
        "no_id": F.col("user_id").isNotNull(),
        "bad_time": F.col("ts").isNotNull(),
    }


def accepted_rows(feed: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Return parsed rows with an exact match in ``actions``, a user ID and a valid timestamp. Duplicates are kept."""
    accepted_df = _parse_feed(feed).filter(
        reduce(and_, _validation_rules(actions).values())
    )
    return accepted_df.select(
        "delivery_id", "received", "user_id", "action", "ts", "plan"
    )


def rejected_rows(feed: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Return invalid rows with their raw values and the first failed validation rule as ``reason``."""
    reason = F.coalesce(
        *[
            F.when(~is_valid, name)
            for name, is_valid in _validation_rules(actions).items()
        ]
    )
    rejected_df = (
        _parse_feed(feed).withColumn("reason", reason).filter("reason IS NOT NULL")
    )
    return rejected_df.select(
        "delivery_id", "received", "user_id", "action", "time", "plan", "reason"
    )


def valid_deliveries(feed: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Return deduplicated ``accepted_rows``. A redelivery matches its original in every column."""
    return accepted_rows(feed, actions).distinct()


def union_deliveries(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union ``events`` with ``deliveries``. Rows from ``events`` get a null ``received``, meaning always available."""
    return events.unionByName(
        align_id_type(events, deliveries), allowMissingColumns=True
    )

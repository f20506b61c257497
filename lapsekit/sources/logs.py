"""Readers for single-table logs, with specs for the customer orders and clickstream datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.sources.action_tables import table_path
from lapsekit.spec import ChurnSpec

_PRIORITIES = ("p1", "p2", "p3", "p4", "p5", "other")

ORDERS_SPEC = ChurnSpec(
    actions=_PRIORITIES,
    activity_actions=_PRIORITIES,
    start=date(1995, 1, 1),
    end=date(2001, 8, 2),
)

CLICKSTREAM_SPEC = ChurnSpec(
    actions=("click", "error", "purchase", "signup", "view"),
    activity_actions=("view", "click", "purchase"),
    start=date(2024, 1, 1),
    end=date(2024, 1, 31),
    horizon_days=3,
)


def as_events(
    df: DataFrame, user: str, time: str, action: Column, plan: str | None = None
) -> DataFrame:
    """Map source columns to the event log schema. Timezone-aware timestamps are converted to the session time zone."""
    return df.select(
        F.col(user).alias("user_id"),
        action.alias("action"),
        F.col(time).cast("timestamp_ntz").alias("ts"),
        (F.col(plan) if plan else F.lit(None)).cast("string").alias("plan"),
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer orders as events, mapping order priority to ``action`` and order status to ``plan``.

    Orders with a null or unknown priority get the action ``other`` and still count as activity.
    """
    orders = spark.read.parquet(table_path(data_dir, "orders"))
    priority = F.concat(F.lit("p"), F.substring_index("o_orderpriority", "-", 1))
    action = F.when(priority.isin(*_PRIORITIES), priority).otherwise("other")
    return as_events(
        orders,
        user="o_custkey",
        time="o_orderdate",
        action=action,
        plan="o_orderstatus",
    )


def read_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clickstream as events, mapping event type to ``action``."""
    clickstream = spark.read.parquet(table_path(data_dir, "events"))
    return as_events(clickstream, user="user_id", time="ts", action=F.col("event_type"))

"""Reporting calendar: date spines, report keys and rollup periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.spec import ChurnSpec

# A period ID is the period's length in days plus one of these base offsets.
FORWARD_PERIOD_BASE = 1000
BACKWARD_PERIOD_BASE = 2000


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per ``day`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets = spark.range((end - start).days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )


def cross_join_values(df: DataFrame, **choices: Sequence) -> DataFrame:
    """Cross join ``df`` with the values of each new column, e.g. ``cross_join_values(df, action=spec.actions)``."""
    for col_name, values in choices.items():
        df = df.withColumn(col_name, F.explode(F.lit(list(values))))
    return df


def build_report_keys(spark: SparkSession, **choices: Sequence) -> DataFrame:
    """Return one row per combination of the given values, so that reports include keys with no data."""
    return cross_join_values(spark.range(1, numPartitions=1), **choices).drop("id")


def build_periods(spark: SparkSession, spec: ChurnSpec) -> DataFrame:
    """For each day and period length, build a forward period starting on that day and a backward one ending before it.

    Returns ``day, period_id, period_days, first_day``.
    """
    day, length = F.col("day"), F.col("period_days")
    forward = F.struct(
        (length + FORWARD_PERIOD_BASE).alias("period_id"), day.alias("first_day")
    )
    backward = F.struct(
        (length + BACKWARD_PERIOD_BASE).alias("period_id"),
        F.date_sub(day, length).alias("first_day"),
    )
    period_spine = cross_join_values(
        build_date_spine(spark, spec.start, spec.end), period_days=spec.period_lengths
    )
    return period_spine.select(
        "day", "period_days", F.inline(F.array(forward, backward))
    )


def build_rollup_periods(spark: SparkSession, spec: ChurnSpec) -> DataFrame:
    """Build the reporting periods in their storage schema.

    Returns ``period_id, time_id, period_start, period_end``, where ``period_end`` is exclusive.
    """
    return build_periods(spark, spec).select(
        "period_id",
        F.col("day").cast("timestamp_ntz").alias("time_id"),
        F.col("first_day").cast("timestamp_ntz").alias("period_start"),
        F.date_add("first_day", "period_days")
        .cast("timestamp_ntz")
        .alias("period_end"),
    )

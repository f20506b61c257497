"""Approximate distinct user counts from compact stored sketches, so new queries do not rescan the events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date
from lapsekit.operators.activity import filter_valid_events, user_days
from lapsekit.operators.calendar import build_date_spine, build_periods
from lapsekit.spec import ChurnSpec

SKETCH_PRECISION = 14
"""The base-2 logarithm of a sketch's capacity. At 14 the standard error is below 1%."""


def daily_sketches(activity: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per ``day``."""
    return (
        user_days(activity)
        .groupBy("day")
        .agg(F.hll_sketch_agg("user_id", precision).alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Estimate ``active_users`` for each calendar ``day`` and ``period_id``, using only ``daily_sketches``."""
    period_dates = F.sequence(
        "first_day", F.date_add("first_day", F.col("period_days") - 1)
    )
    period_days_df = build_periods(sketches.sparkSession, spec).withColumn(
        "member", F.explode(period_dates)
    )
    joined_df = period_days_df.join(
        sketches.withColumnRenamed("day", "member"), "member", "left"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return joined_df.groupBy("day", "period_id").agg(estimate.alias("active_users"))


def weekly_sketches(
    activity: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Build one theta ``sketch`` of active users per ``week``, keyed by its Monday. Theta sketches support intersection."""
    grouped_by_week = filter_valid_events(activity).groupBy(
        F.trunc(to_calendar_date(), "week").alias("week")
    )
    return grouped_by_week.agg(F.theta_sketch_agg("user_id", precision).alias("sketch"))


def estimate_shared_users(sketches: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Estimate ``shared_users`` for each pair of weeks with ``week_a <= week_b``, using only ``weekly_sketches``."""
    later_weeks = F.sequence("week_a", F.lit(spec.last_day), F.expr("INTERVAL 7 DAYS"))
    week_pairs = _week_starts(sketches.sparkSession, spec.start, spec.end).withColumn(
        "week_b", F.explode(later_weeks)
    )
    for side in "ab":
        week_pairs = week_pairs.join(
            sketches.selectExpr(f"week AS week_{side}", f"sketch AS {side}"),
            f"week_{side}",
            "left",
        )
    overlap = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return week_pairs.select(
        "week_a", "week_b", F.coalesce(overlap, F.lit(0)).alias("shared_users")
    )


def _week_starts(spark: SparkSession, start: date, end: date) -> DataFrame:
    return (
        build_date_spine(spark, start, end)
        .select(F.trunc("day", "week").alias("week_a"))
        .distinct()
    )

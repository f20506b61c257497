"""Data quality checks to run on the sources before a build."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.bands import bucketize
from lapsekit.functions.times import to_calendar_date
from lapsekit.operators.calendar import build_report_keys
from lapsekit.spec import ChurnSpec


def source_quality(
    events: DataFrame, spec: ChurnSpec, first_day: date, last_day: date
) -> DataFrame:
    """Report nulls, duplicates, out-of-range timestamps, missing days, never-active users and skew.

    The logs are expected to cover ``first_day`` through ``last_day``, inclusive.
    Returns one row per action: ``n_rows, n_null_id, n_null_time, n_repeats, n_stray, n_empty_days, n_users,
    n_never_active, max_user_rows``.
    """
    row_count = F.col("n")
    user_id = F.col("user_id")
    in_range = F.col("day").between(first_day, last_day)
    time_stats = (
        events.groupBy("action", to_calendar_date().alias("day"))
        .agg(F.count("*").alias("n"))
        .groupBy("action")
        .agg(
            F.sum(F.when(F.col("day").isNull(), row_count)).alias("n_null_time"),
            F.sum(F.when(~in_range, row_count)).alias("n_stray"),
            F.count_if(in_range).alias("n_days"),
        )
    )

    is_activity = F.col("action").isin(*spec.activity_actions) & F.col("ts").isNotNull()
    user_stats = (
        events.groupBy("action", "user_id", "ts", "plan")
        .agg(F.count("*").alias("copies"))
        .groupBy("action", "user_id")
        .agg(
            F.sum("copies").alias("n"),
            F.count("*").alias("n_distinct"),
            F.max(is_activity).alias("active"),
        )
        .withColumn("active", F.max("active").over(Window.partitionBy("user_id")))
        .groupBy("action")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(user_id.isNull(), row_count)).alias("n_null_id"),
            F.sum(row_count - F.col("n_distinct")).alias("n_repeats"),
            F.count(user_id).alias("n_users"),
            F.count_if(user_id.isNotNull() & ~F.col("active")).alias("n_never_active"),
            F.max(F.when(user_id.isNotNull(), row_count)).alias("max_user_rows"),
        )
    )

    actions_df = build_report_keys(events.sparkSession, action=spec.actions)
    report = actions_df.join(
        user_stats.join(time_stats, "action"), "action", "left"
    ).fillna(0)
    n_empty_days = ((last_day - first_day).days + 1 - F.col("n_days")).alias(
        "n_empty_days"
    )
    issue_cols = ["n_null_id", "n_null_time", "n_repeats", "n_stray", n_empty_days]
    return report.select(
        "action", "n_rows", *issue_cols, "n_users", "n_never_active", "max_user_rows"
    )


def delivery_lateness(deliveries: DataFrame) -> DataFrame:
    """Bucket valid deliveries by arrival delay in days, to show how long to wait for late-arriving data.

    Returns ``action, days_late_from, n_deliveries, share_so_far``, where ``share_so_far`` is the cumulative share.
    The first bucket is null and contains deliveries whose event date is after their received date.
    """
    delay_bucket = bucketize(
        F.datediff(to_calendar_date("received"), to_calendar_date())
    ).alias("days_late_from")
    histogram = deliveries.groupBy("action", delay_bucket).agg(
        F.count("*").alias("n_deliveries")
    )
    action_window = Window.partitionBy("action")
    total = F.sum("n_deliveries")
    return histogram.withColumn(
        "share_so_far",
        total.over(action_window.orderBy("days_late_from")) / total.over(action_window),
    )


def heavy_users(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: users that account for at least ``min_share`` of an action's rows.

    Uses one frequent-items sketch per action instead of per-user counts, so shuffle size does not grow with the data.
    Estimates are off by at most ``max_error * n_rows``, and no user below ``min_share - max_error`` is reported.
    Returns ``action, user_id, estimated_rows, n_rows``.
    """
    threshold = min_share - max_error / 2
    # Sketch error is at most 3.5 / max_items_tracked of its rows; allow half of max_error on each side of the threshold.
    max_items_tracked = math.ceil(3.5 / (max_error / 2))
    top_k = F.expr(
        f"approx_top_k(user_id, {math.ceil(1 / (min_share - max_error))}, {max_items_tracked})"
    )
    top_k_df = (
        events.filter("user_id IS NOT NULL")
        .groupBy("action")
        .agg(top_k.alias("top"), F.count("*").alias("n_rows"))
    )
    candidates = top_k_df.select(
        "action", F.inline("top").alias("user_id", "estimated_rows"), "n_rows"
    )
    return candidates.filter(F.col("estimated_rows") >= F.col("n_rows") * threshold)

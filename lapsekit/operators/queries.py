"""Predefined read-only queries for activity, labels and features over a data directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators import activity as activity_operators
from lapsekit.operators import event_time, features, labels, snapshots, spells
from lapsekit.operators.summary import as_summary
from lapsekit.sources.action_tables import read_activity, read_events
from lapsekit.sources.feed import read_feed, valid_deliveries, union_deliveries
from lapsekit.sources.logs import (
    CLICKSTREAM_SPEC,
    ORDERS_SPEC,
    read_clickstream,
    read_orders,
)
from lapsekit.spec import WEB_PRODUCT

PEAK_DAY = date(2014, 6, 17)
FEED_DAYS = (date(2014, 8, 1), date(2014, 8, 20))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the activity tables."""
    return activity_operators.deduplicate_activity(
        read_activity(spark, data_dir, WEB_PRODUCT)
    )


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest activity."""
    return activity_operators.first_seen(read_activity(spark, data_dir, WEB_PRODUCT))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active users by day and plan."""
    return activity_operators.active_days(read_activity(spark, data_dir, WEB_PRODUCT))


def cohort_history(
    spark: SparkSession, data_dir: str, day: date = PEAK_DAY
) -> DataFrame:
    """Return all past and future active days of the users who were active on the given day."""
    return activity_operators.get_cohort_history(active_days(spark, data_dir), day)


def churn_labels_on_day(
    spark: SparkSession, data_dir: str, day: date = PEAK_DAY
) -> DataFrame:
    """Return the churn labels for a single day."""
    return labels.build_churn_labels_for_day(
        read_activity(spark, data_dir, WEB_PRODUCT), day, WEB_PRODUCT
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full label panel, flagging labels whose horizon has been fully observed."""
    panel = labels.churn_labels(
        read_activity(spark, data_dir, WEB_PRODUCT), WEB_PRODUCT
    )
    return labels.with_label_complete(panel, WEB_PRODUCT)


def churn_labels_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer churn labels, treating an order of any priority as activity."""
    return labels.churn_labels(read_orders(spark, data_dir), ORDERS_SPEC)


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per label, action and lookback window."""
    summary = as_summary(read_events(spark, data_dir, WEB_PRODUCT))
    return features.compute_window_features(summary, WEB_PRODUCT, ["count"])


def action_time_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time variance, in seconds squared, per label, action and lookback window."""
    summary = as_summary(read_events(spark, data_dir, WEB_PRODUCT))
    return features.compute_window_features(summary, WEB_PRODUCT, ["variance"])


def action_time_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean event time, in epoch seconds, per label, action and lookback window."""
    summary = as_summary(read_events(spark, data_dir, WEB_PRODUCT))
    return features.compute_window_features(summary, WEB_PRODUCT, ["mean"])


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table: one row per label, with a column for every feature of every action."""
    return features.feature_matrix(
        as_summary(read_events(spark, data_dir, WEB_PRODUCT)), WEB_PRODUCT
    )


def feature_matrix_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer training table, treating each order priority as an action."""
    return features.feature_matrix(
        as_summary(read_orders(spark, data_dir)), ORDERS_SPEC
    )


def features_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and all feature families for the clickstream, using a three-day horizon."""
    return features.compute_window_features(
        as_summary(read_clickstream(spark, data_dir)), CLICKSTREAM_SPEC
    )


def scoring_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for all non-churned users as of the start of the day after the last observed day."""
    summary = as_summary(read_events(spark, data_dir, WEB_PRODUCT))
    return snapshots.scoring_snapshot(
        summary, WEB_PRODUCT.last_observed_day + timedelta(days=1), WEB_PRODUCT
    )


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 28-day counts known at the start of each feed day, alongside their final values."""
    deliveries = valid_deliveries(read_feed(spark, data_dir), WEB_PRODUCT.actions)
    events = union_deliveries(read_events(spark, data_dir, WEB_PRODUCT), deliveries)
    return snapshots.point_in_time_counts(events, WEB_PRODUCT.between(*FEED_DAYS))


def early_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new user's action counts for the first days after their start time."""
    return event_time.count_early_actions(
        read_events(spark, data_dir, WEB_PRODUCT), WEB_PRODUCT
    )


def event_time_lookbacks(
    spark: SparkSession, data_dir: str, trigger: str = "vprice"
) -> DataFrame:
    """Return the user's activity in the lookback windows preceding each event of the trigger action."""
    return event_time.compute_event_time_lookbacks(
        read_events(spark, data_dir, WEB_PRODUCT), trigger, WEB_PRODUCT
    )


def activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity spells and the days until reactivation, if any."""
    return spells.activity_spells(
        read_activity(spark, data_dir, WEB_PRODUCT), WEB_PRODUCT
    )


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's plan changes with their effective dates."""
    return spells.plan_history(read_activity(spark, data_dir, WEB_PRODUCT))

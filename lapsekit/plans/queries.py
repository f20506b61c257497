"""Preconfigured batch job runs. Each writes to a new scratch directory and returns the result read back from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date, start_of_day
from lapsekit.operators.activity import (
    filter_activity_events,
    filter_valid_events,
    first_seen,
)
from lapsekit.operators.features import count_matrix
from lapsekit.operators.labels import LABEL_KEY, churn_labels, build_visit_labels
from lapsekit.operators.summary import as_summary
from lapsekit.plans import refresh
from lapsekit.plans.daily_close import close_days
from lapsekit.plans.ingest import DeliveryStore
from lapsekit.plans.lookup import labelled_events_on
from lapsekit.plans.warehouse import Warehouse, run_steps_concurrently
from lapsekit.session import scratch_folder
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import DEFAULT_BUCKETS, by_user
from lapsekit.sources.action_tables import read_activity, read_events
from lapsekit.sources.feed import accepted_rows, read_feed, union_deliveries
from lapsekit.spec import WEB_PRODUCT, ChurnSpec

LEGACY_SPEC = replace(WEB_PRODUCT, compat=True)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def _create_user_bucketed_table(
    spark: SparkSession, name: str, key_columns: Sequence[str], is_wide: bool = False
) -> KeyedTable:
    return KeyedTable(
        spark,
        scratch_folder(spark, name),
        key_columns,
        [by_user(DEFAULT_BUCKETS)],
        is_wide=is_wide,
    )


def _delivered_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read activity events from the feed. Duplicates are kept because they do not affect the results."""
    return accepted_rows(read_feed(spark, data_dir), WEB_PRODUCT.activity_actions)


def index_action_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the action tables for lookups by user and time, and return statistics per action and user."""
    events_table = _warehouse(spark).events
    events_table.replace(read_events(spark, data_dir, WEB_PRODUCT))
    return (
        events_table.read()
        .groupBy("action", "user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(to_calendar_date()).alias("n_days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the feed, and return the status of each delivery."""
    delivery_store = DeliveryStore(spark, scratch_folder(spark, "inbox"))
    delivery_store.ingest(read_feed(spark, data_dir), WEB_PRODUCT)
    return delivery_store.outcomes().drop("received")


def first_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store first-seen timestamps, upsert from the feed, and return the change status of each user."""
    table = _create_user_bucketed_table(spark, "first-seen", ["user_id"])
    table.replace(
        first_seen(filter_valid_events(read_activity(spark, data_dir, WEB_PRODUCT)))
    )
    previous_df = table.read()
    refresh.upsert_first_seen(table, _delivered_activity(spark, data_dir))
    diff_df = refresh.with_change_columns(table.read(), previous_df, table.key)
    return diff_df.selectExpr(
        "user_id", "first_ts", "previous.first_ts AS previous_ts", "change"
    )


def labels_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the label panel, refresh it from the feed, and return the change status of each label."""
    spec = replace(WEB_PRODUCT, actions=WEB_PRODUCT.activity_actions, mean_actions=None)
    table = _create_user_bucketed_table(spark, "labels", LABEL_KEY)
    history = _warehouse(spark).history
    events = read_events(spark, data_dir, spec)
    initial_load_steps = {
        "labels": lambda: table.replace(churn_labels(events, spec)),
        "the daily summary": lambda: history.reset(events, spec),
    }
    run_steps_concurrently(spark, initial_load_steps)
    previous_df = table.read()
    history.merge(
        read_feed(spark, data_dir).filter(F.col("action").isin(*spec.actions)), spec
    )
    refresh.refresh_labels(table, history.summary, history.merged_after(0), spec)
    return refresh.with_change_columns(table.read(), previous_df, table.key).drop(
        "previous"
    )


def features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store counts and variances, refresh them from the feed, and return the features that changed."""
    table = _create_user_bucketed_table(spark, "features", LABEL_KEY, is_wide=True)
    history = _warehouse(spark).history
    events = read_events(spark, data_dir, WEB_PRODUCT)

    def build_summary() -> None:
        history.reset(events, WEB_PRODUCT)
        history.merge(read_feed(spark, data_dir), WEB_PRODUCT)

    write_initial_features = partial(
        refresh.store_features, table, as_summary(events), WEB_PRODUCT
    )
    run_steps_concurrently(
        spark, {"features": write_initial_features, "the daily summary": build_summary}
    )
    return refresh.refresh_features(
        table, history.summary, history.merged_after(0), WEB_PRODUCT
    )


def labels_daily_close(
    spark: SparkSession,
    data_dir: str,
    first_run_date: date = date(2014, 8, 1),
    today: date = date(2014, 8, 15),
) -> DataFrame:
    """Backfill the scheduled daily runs and return the labels they finalized."""
    table = _warehouse(spark).closed_labels
    activity = union_deliveries(
        read_activity(spark, data_dir, WEB_PRODUCT),
        _delivered_activity(spark, data_dir),
    )
    close_days(table, activity, first_run_date, today, WEB_PRODUCT)
    return table.read()


def add_action_backfill(
    spark: SparkSession, data_dir: str, action: str = "seo"
) -> DataFrame:
    """Store the count matrix without ``action``, then backfill that action's columns."""
    table = KeyedTable(spark, scratch_folder(spark, "counts"), LABEL_KEY)
    other_actions = [name for name in WEB_PRODUCT.actions if name != action]
    summary = as_summary(read_events(spark, data_dir, WEB_PRODUCT, other_actions))
    table.replace(count_matrix(summary, WEB_PRODUCT, actions=other_actions))
    refresh.add_action(
        table, read_events(spark, data_dir, WEB_PRODUCT, [action]), action, WEB_PRODUCT
    )
    return table.read()

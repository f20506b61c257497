"""Entry points for the streaming jobs. Each processes all available input in a new scratch directory, then stops."""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from lapsekit.models.logistic import saved_count_model
from lapsekit.operators.summary import as_summary
from lapsekit.session import map_concurrently, scratch_folder
from lapsekit.sources.action_tables import read_activity, read_events
from lapsekit.sources.streams import stream_events, stream_feed
from lapsekit.spec import WEB_PRODUCT
from lapsekit.streaming.activity import ActivityLog, DailyActiveUsers, FeatureState
from lapsekit.streaming.alerts import ChurnAlerts, Winbacks
from lapsekit.streaming.deliveries import (
    FeedRouting,
    HourlyActionCounts,
    LookbackCounts,
)
from lapsekit.streaming.scoring import LiveScores


def _activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_events(spark, data_dir, WEB_PRODUCT, WEB_PRODUCT.activity_actions)


def stream_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity tables and return the deduplicated activity log."""
    job = ActivityLog(spark, scratch_folder(spark, "activity"), WEB_PRODUCT)
    return job.catch_up(_activity_stream(spark, data_dir))


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of active and new users."""
    job = DailyActiveUsers(spark, scratch_folder(spark, "daily-users"), WEB_PRODUCT)
    return job.catch_up(_activity_stream(spark, data_dir))


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn alerts as of the end of the last observed day."""
    job = ChurnAlerts(spark, scratch_folder(spark, "alerts"), WEB_PRODUCT)
    return job.catch_up(_activity_stream(spark, data_dir))


def stream_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time count, latest timestamp, mean and variance per user and action."""
    job = FeatureState(spark, scratch_folder(spark, "feature-state"), WEB_PRODUCT)
    return job.catch_up(stream_events(spark, data_dir, WEB_PRODUCT))


def stream_feed_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries routed to each action's output and to quarantine, by receipt date."""
    job = FeedRouting(spark, scratch_folder(spark, "inbox"), WEB_PRODUCT)
    return job.catch_up(stream_feed(spark, data_dir))


def stream_hourly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per action and hour, for deliveries within the allowed lateness."""
    job = HourlyActionCounts(spark, scratch_folder(spark, "hourly-counts"), WEB_PRODUCT)
    return job.catch_up(stream_feed(spark, data_dir))


def stream_lookback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and action over a sliding seven-day window."""
    job = LookbackCounts(spark, scratch_folder(spark, "lookback-counts"), WEB_PRODUCT)
    return job.catch_up(stream_feed(spark, data_dir))


def stream_winbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churned users who reappear in the feed."""
    job = Winbacks(spark, scratch_folder(spark, "winbacks"), WEB_PRODUCT)
    job.watch(read_activity(spark, data_dir, WEB_PRODUCT))
    return job.catch_up(stream_feed(spark, data_dir))


def stream_churn_scores(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Score each active user-day in the feed. Rerunning with the same paths loads the saved model and resumes."""
    events = read_events(spark, data_dir, WEB_PRODUCT)
    model_path = model_path or scratch_folder(spark, "churn-model")
    job = LiveScores(
        spark, target or scratch_folder(spark, "live-scores"), WEB_PRODUCT, None
    )
    load_or_train = partial(
        saved_count_model, model_path, as_summary(events), WEB_PRODUCT
    )
    job.model, _ = map_concurrently(
        spark, call, [load_or_train, partial(job.history.seed, events, WEB_PRODUCT)]
    )
    return job.catch_up(
        stream_feed(spark, data_dir, id_type=dict(events.dtypes)["user_id"])
    )

"""Predefined reports that run against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators.summary import as_summary
from lapsekit.reports import (
    adoption,
    churn,
    engagement,
    feature_profile,
    quality,
    sketches,
)
from lapsekit.session import materialize
from lapsekit.sources.action_tables import read_activity, read_events
from lapsekit.sources.feed import read_feed, valid_deliveries
from lapsekit.spec import WEB_PRODUCT, WEB_PRODUCT_LOGGED_SINCE, WEB_PRODUCT_PLANS

LAST_FULL_COHORT_DAY = date(2014, 6, 30)


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_activity(spark, data_dir, WEB_PRODUCT)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, WEB_PRODUCT)


def _read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_summary(_events(spark, data_dir))


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, duplicates, out-of-range timestamps, missing days, never-active users and skew per action table."""
    log_date_range = (WEB_PRODUCT_LOGGED_SINCE, WEB_PRODUCT.last_observed_day)
    return quality.source_quality(
        _events(spark, data_dir), WEB_PRODUCT, *log_date_range
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of delivery delays, in days, for each action."""
    return quality.delivery_lateness(
        valid_deliveries(read_feed(spark, data_dir), WEB_PRODUCT.actions)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shared and bot accounts that make up at least 0.5% of an action table's rows."""
    return quality.heavy_users(_events(spark, data_dir))


def active_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users in each forward and backward calendar period."""
    return engagement.active_users_by_period(_activity(spark, data_dir), WEB_PRODUCT)


def period_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user retention from each backward period to its forward period."""
    return engagement.period_retention(_activity(spark, data_dir), WEB_PRODUCT)


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, resurrected, lapsed and live users per day."""
    return engagement.growth_accounting(_activity(spark, data_dir), WEB_PRODUCT)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention curve for each weekly cohort of new users."""
    return engagement.cohort_retention(_activity(spark, data_dir), WEB_PRODUCT)


def approx_active_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate active users per period."""
    sketches_df = materialize(
        sketches.daily_sketches(_activity(spark, data_dir)), "daily-sketches"
    )
    return sketches.estimate_active_users(sketches_df, WEB_PRODUCT)


def approx_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize weekly sketches and use them to estimate the user overlap between each pair of weeks."""
    sketches_df = materialize(
        sketches.weekly_sketches(_activity(spark, data_dir)), "weekly-sketches"
    )
    return sketches.estimate_shared_users(sketches_df, WEB_PRODUCT)


def churn_rate_by_day_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and seven-day churn rates for each plan."""
    return churn.churn_rate_by_day_plan(_activity(spark, data_dir), WEB_PRODUCT)


def churn_by_plan_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn on the days when users upgrade, downgrade or keep their plan."""
    return churn.churn_by_plan_change(
        _activity(spark, data_dir), WEB_PRODUCT, WEB_PRODUCT_PLANS
    )


def churn_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by user tenure and number of active days."""
    return churn.churn_rate_by_tenure(_activity(spark, data_dir), WEB_PRODUCT)


def horizon_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the churn rate and post-horizon reactivations for each horizon from 2 to 90 days."""
    return churn.horizon_sensitivity(_activity(spark, data_dir), WEB_PRODUCT)


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve (time to first churn) for each monthly cohort of new users."""
    return churn.survival_curve(_activity(spark, data_dir), WEB_PRODUCT)


def activity_definition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how labels would change if every action counted as activity."""
    return churn.activity_definition_impact(_events(spark, data_dir), WEB_PRODUCT)


def last_action_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which actions users tend to perform last on the day they churn."""
    return churn.last_action_before_churn(_events(spark, data_dir), WEB_PRODUCT)


def action_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 28-day adoption and time to first use of each action among new users."""
    cohort_spec = WEB_PRODUCT.between(WEB_PRODUCT.start, LAST_FULL_COHORT_DAY)
    return adoption.action_adoption(_events(spark, data_dir), cohort_spec)


def churn_lift_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rates of users who did and did not perform each action, for each lookback."""
    return feature_profile.churn_lift_by_action(
        _read_summary(spark, data_dir), WEB_PRODUCT
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the count features and the churn label."""
    return feature_profile.feature_correlations(
        _read_summary(spark, data_dir), WEB_PRODUCT
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each action's 28-day count relative to the first month."""
    return feature_profile.feature_drift(_read_summary(spark, data_dir), WEB_PRODUCT)


def churn_action_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of recent actions and their churn rates."""
    return feature_profile.churn_action_sets(
        _read_summary(spark, data_dir), WEB_PRODUCT
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each count feature."""
    return feature_profile.feature_quantiles(
        _read_summary(spark, data_dir), WEB_PRODUCT
    )


def compat_difference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that differ between the legacy and corrected features, per action and lookback."""
    return feature_profile.compat_differences(
        _read_summary(spark, data_dir), WEB_PRODUCT
    )

"""Predefined model queries that run against a data directory.

Models are saved to ``model_path`` and results overwrite the table at ``target``. Both default to new scratch
directories.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.models import alive, forecast, segments, validation
from lapsekit.models.importance import compute_feature_importance
from lapsekit.models.inputs import build_all_inputs
from lapsekit.models.logistic import (
    fit_churn,
    fit_count_model,
    rank_at_risk,
    saved_count_model,
    score,
)
from lapsekit.models.return_time import build_absence_labels, predict_absence
from lapsekit.operators.activity import filter_activity_events
from lapsekit.operators.features import count_matrix, feature_matrix
from lapsekit.operators.summary import as_summary
from lapsekit.session import materialize, scratch_folder
from lapsekit.sinks.files import FileSystemClient
from lapsekit.sinks.table import Table
from lapsekit.sources.action_tables import read_activity, read_events
from lapsekit.spec import WEB_PRODUCT, WEB_PRODUCT_LOGGED_SINCE

SETTLED_SPEC = WEB_PRODUCT.settled()
FIRST_TEST_DAY = date(2014, 6, 1)
BACKTEST_MONTHS = (date(2014, 4, 1), date(2014, 5, 1), date(2014, 6, 1))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, WEB_PRODUCT)


def _build_settled_counts(events: DataFrame) -> DataFrame:
    return materialize(count_matrix(as_summary(events), SETTLED_SPEC), "counts")


def _split_by_time(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (labels settled before ``FIRST_TEST_DAY``) and a test set (that day onwards)."""
    is_training = F.col("day") < FIRST_TEST_DAY - SETTLED_SPEC.grace
    is_test = F.col("day") >= FIRST_TEST_DAY
    materialized = materialize(features.filter(is_training | is_test), "features")
    return materialized.filter(is_training), materialized.filter(is_test)


def _publish(df: DataFrame, target: str | None) -> DataFrame:
    table = Table(df.sparkSession, target or scratch_folder(df.sparkSession, "scores"))
    table.replace(df)
    return table.read()


def engagement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the engagement levels of the current user base 26 weeks ahead."""
    activity = read_activity(spark, data_dir, WEB_PRODUCT)
    return forecast.forecast_engagement(
        activity, WEB_PRODUCT.start, WEB_PRODUCT.last_observed_day
    )


def alive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each user has not permanently churned, based on their visit history."""
    activity = read_activity(spark, data_dir, WEB_PRODUCT)
    histories = alive.visit_histories(
        activity, WEB_PRODUCT_LOGGED_SINCE, WEB_PRODUCT.last_observed_day
    )
    return alive.alive_probability(histories)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a behavioural segment."""
    return segments.segment_users(_events(spark, data_dir), WEB_PRODUCT)


def churn_logistic_fit(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit the logistic regression on count features, save it and return its weights."""
    fit = fit_count_model(as_summary(_events(spark, data_dir)), WEB_PRODUCT)
    fit.save(model_path or scratch_folder(spark, "churn-model"))
    return fit.weights(spark)


def churn_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the count model, retraining it for each test month."""
    return validation.backtest(
        _build_settled_counts(_events(spark, data_dir)), BACKTEST_MONTHS, SETTLED_SPEC
    )


def lookback_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validation loss for each lookback and flag the best one."""
    return validation.select_lookback(
        _build_settled_counts(_events(spark, data_dir)), SETTLED_SPEC
    )


def at_risk_users(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rank the users active in the last observed week by churn risk and write the ranking to ``target``.

    Uses the saved count model, fitting it only if it does not exist.
    """
    summary = as_summary(_events(spark, data_dir))
    last_day = WEB_PRODUCT.last_observed_day
    model = saved_count_model(
        model_path or scratch_folder(spark, "churn-model"), summary, WEB_PRODUCT
    )
    return _publish(
        rank_at_risk(
            model, summary, last_day - timedelta(days=6), last_day, WEB_PRODUCT
        ),
        target,
    )


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Score the test period and write the scores to ``target``.

    Uses the saved model trained on all feature families, fitting it only if it does not exist.
    """
    training, test = _split_by_time(
        feature_matrix(as_summary(_events(spark, data_dir)), SETTLED_SPEC)
    )
    model_path = model_path or scratch_folder(spark, "churn-model")
    fallback = None
    if FileSystemClient(spark, model_path).exists(model_path):
        model = PipelineModel.load(model_path)
    else:
        fit = fit_churn(training, build_all_inputs(SETTLED_SPEC), standardize=True)
        model = fit.save(model_path)
        fallback = (fit.n_churned + 1) / (fit.n_train + 2)
    return _publish(
        score(model, test, fallback).select("day", "user_id", "churned", "probability"),
        target,
    )


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing predicted and observed churn rates in each probability bin."""
    return validation.compute_calibration(churn_scores(spark, data_dir))


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by random forest feature importance."""
    training, test = _split_by_time(
        feature_matrix(as_summary(_events(spark, data_dir)), SETTLED_SPEC)
    )
    return compute_feature_importance(training, test, build_all_inputs(SETTLED_SPEC))


def return_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted days until each user's next activity, for the out-of-time test set."""
    events = _events(spark, data_dir)
    labels = build_absence_labels(
        filter_activity_events(events, SETTLED_SPEC), SETTLED_SPEC
    )
    training, test = _split_by_time(
        feature_matrix(as_summary(events), SETTLED_SPEC, ["count", "last"], labels)
    )
    return predict_absence(training, test, SETTLED_SPEC).select(
        "day", "user_id", "days_away", "predicted_days"
    )

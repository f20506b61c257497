"""Churn model evaluation: calibration, monthly backtesting and cross-validation grouped by user."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.models.inputs import build_count_inputs
from lapsekit.models.logistic import count_labels, fit_churn, score
from lapsekit.operators.features import get_count_columns
from lapsekit.session import map_concurrently, create_local_dataframe
from lapsekit.spec import ChurnSpec

_MIN_LIKELIHOOD = 1e-300


def log_loss(scored: DataFrame) -> float | None:
    """Return the mean natural log loss of ``probability`` against ``churned``, or ``None`` if there are no scores."""
    likelihood = F.when(F.col("churned") == 1, F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    return scored.agg(F.avg(-F.ln(likelihood + _MIN_LIKELIHOOD))).first()[0]


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC of ``probability`` against ``churned``. Tied pairs count as one half."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="churned", numBins=0
    )
    return evaluator.evaluate(scored)


def compute_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed churn rates in equal-width bins of ``probability``.

    Returns ``probability_from, n_anchors, mean_probability, churn_rate`` for each non-empty bin.
    """
    lower_bound = (
        F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1)) / n_bins
    )
    return scored.groupBy(lower_bound.alias("probability_from")).agg(
        F.count("*").alias("n_anchors"),
        F.avg("probability").alias("mean_probability"),
        F.avg("churned").alias("churn_rate"),
    )


def backtest(
    counts: DataFrame, test_months: Sequence[date], spec: ChurnSpec
) -> DataFrame:
    """For each month, train on the count matrix rows whose labels were settled before it, and evaluate on that month.

    Returns ``test_month, n_train, n_test, n_test_churned, auc, log_loss``. The metrics are null unless the training
    and test sets each contain both classes.
    """

    def evaluate(month: date) -> tuple:
        training = counts.filter(
            F.col("day") <= month - timedelta(days=spec.horizon_days)
        )
        fit = fit_churn(training, build_count_inputs(spec))
        test = counts.filter(F.trunc("day", "month") == month)
        n_test, n_churned = count_labels(test)
        metrics = (None, None)
        if fit.model and 0 < n_churned < n_test:
            scored = score(fit.model, test)
            metrics = (area_under_roc(scored), log_loss(scored))
        return month, fit.n_train, n_test, n_churned, *metrics

    schema = "test_month date, n_train bigint, n_test bigint, n_test_churned bigint, auc double, log_loss double"
    return create_local_dataframe(
        counts.sparkSession,
        map_concurrently(counts.sparkSession, evaluate, test_months),
        schema,
    )


def select_lookback(counts: DataFrame, spec: ChurnSpec, n_folds: int = 3) -> DataFrame:
    """Cross-validate one model per lookback on a count matrix, keeping all of a user's rows in the same fold.

    Returns ``lookback, fold, n_test, log_loss, chosen``. The lookback with the lowest mean loss is chosen.
    """
    fold_key = (
        F.xxhash64("user_id")
        if dict(counts.dtypes)["user_id"] == "string"
        else F.col("user_id")
    )
    counts_with_fold = counts.withColumn("fold", F.pmod(fold_key, F.lit(n_folds)))

    def evaluate(params: tuple[int, int]) -> tuple:
        lookback, fold = params
        candidate_spec = replace(spec, lookbacks=(lookback,))
        features = counts_with_fold.select(
            "fold", "churned", *get_count_columns(candidate_spec)
        )
        fit = fit_churn(
            features.filter(F.col("fold") != fold), build_count_inputs(candidate_spec)
        )
        test = features.filter(F.col("fold") == fold)
        return lookback, fold, test.count(), log_loss(score(fit.model, test))

    results = map_concurrently(
        counts.sparkSession, evaluate, product(spec.lookbacks, range(n_folds)), limit=16
    )
    losses: dict[int, list[float]] = {}
    for lookback, _, _, loss in results:
        if loss is not None:
            losses.setdefault(lookback, []).append(loss)
    best_lookback = min(
        sorted(losses), key=lambda lookback: fmean(losses[lookback]), default=None
    )
    schema = "lookback int, fold int, n_test bigint, log_loss double, chosen boolean"
    return create_local_dataframe(
        counts.sparkSession,
        [(*row, row[0] == best_lookback) for row in results],
        schema,
    )

"""Regression model for the number of days until an active user returns."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.models.inputs import (
    build_count_inputs,
    fit_on_inputs,
    build_recency_inputs,
)
from lapsekit.operators.activity import visits
from lapsekit.operators.labels import LABEL_KEY, is_in_label_range
from lapsekit.spec import ChurnSpec


def build_absence_labels(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Label each active day with the number of days until the user's next one, capped at the horizon.

    Returns ``day, user_id, first_day, days_away``.
    """
    days_away = F.least(F.datediff("next_day", "day"), F.lit(spec.horizon_days))
    return (
        visits(activity)
        .filter(is_in_label_range(spec))
        .select(*LABEL_KEY, "first_day", days_away.alias("days_away"))
    )


def predict_absence(
    training: DataFrame, anchors: DataFrame, spec: ChurnSpec, shrinkage: float = 100.0
) -> DataFrame:
    """Fit a ridge regression of ``days_away`` on counts and recency, and add ``predicted_days`` to ``anchors``.

    ``shrinkage`` is the regularisation strength in pseudo-observations, so its effect decreases as the training set
    grows. If the training set is empty, every prediction is the full horizon.
    """
    n_train, mean, stddev = training.agg(
        F.count("*"), F.avg("days_away"), F.stddev_pop("days_away")
    ).first()
    if not stddev:
        return anchors.withColumn(
            "predicted_days", F.lit(float(mean or spec.horizon_days))
        )
    ridge = LinearRegression(
        labelCol="days_away", regParam=shrinkage * stddev / n_train, solver="normal"
    )
    model = fit_on_inputs(
        ridge, build_count_inputs(spec) + build_recency_inputs(spec), training
    )
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(1.0)), F.lit(float(spec.horizon_days))
    )
    return model.transform(anchors).select(
        *anchors.columns, clipped_prediction.alias("predicted_days")
    )

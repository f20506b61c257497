"""Logistic regression churn model: fitting, saving, scoring and ranking."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.models.errors import ConvergenceError
from lapsekit.models.inputs import ModelInput, build_count_inputs, fit_on_inputs
from lapsekit.operators.activity import user_day_window
from lapsekit.operators.features import count_matrix
from lapsekit.operators.ranking import with_rank
from lapsekit.session import materialize, create_local_dataframe
from lapsekit.sinks.files import FileSystemClient
from lapsekit.spec import ChurnSpec

L2_PENALTY = 0.005


@dataclass(frozen=True)
class ChurnFit:
    """A training result. ``model`` is ``None`` unless the training data contained both classes."""

    model: PipelineModel | None
    inputs: Sequence[ModelInput]
    n_train: int
    n_churned: int

    def save(self, path: str) -> PipelineModel | None:
        """Save the model to a new directory and return the reloaded copy, or ``None`` if there is no model."""
        if self.model is None:
            return None
        self.model.save(path)
        return PipelineModel.load(path)

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and each input's coefficient as ``term, weight, n_train, n_churned``."""
        terms = ["intercept", *[feature.name for feature in self.inputs]]
        values = [None] * len(terms)
        if self.model:
            regression = self.model.stages[-1]
            values = [regression.intercept, *regression.coefficients.toArray().tolist()]
        rows = [
            (term, value, self.n_train, self.n_churned)
            for term, value in zip(terms, values, strict=True)
        ]
        return create_local_dataframe(
            spark, rows, "term string, weight double, n_train bigint, n_churned bigint"
        )


def count_labels(anchors: DataFrame) -> tuple[int, int]:
    """Return the total and churned row counts."""
    return tuple(anchors.agg(F.count("*"), F.count_if(F.col("churned") == 1)).first())


def fit_churn(
    training: DataFrame,
    inputs: Sequence[ModelInput],
    l2_penalty: float = L2_PENALTY,
    standardize: bool = False,
    max_steps: int = 500,
) -> ChurnFit:
    """Fit a logistic regression that minimises mean log loss plus ``l2_penalty`` times the sum of squared weights.

    The intercept is not regularised. With ``standardize``, the penalty applies to the weights of inputs scaled to unit
    variance, which converges much faster when the inputs differ widely in scale. Raises ``ConvergenceError`` if the
    fit reaches ``max_steps`` iterations.
    """
    n_train, n_churned = count_labels(training)
    model = None
    if 0 < n_churned < n_train:
        estimator = LogisticRegression(
            labelCol="churned",
            regParam=2 * l2_penalty,
            standardization=standardize,
            maxIter=max_steps,
        )
        model = fit_on_inputs(estimator, inputs, training)
        if model.stages[-1].summary.totalIterations >= max_steps:
            raise ConvergenceError("the logistic model", max_steps)
    return ChurnFit(model, inputs, n_train, n_churned)


def fit_count_model(summary: DataFrame, spec: ChurnSpec) -> ChurnFit:
    """Fit the churn model on count features, using all settled labels."""
    return fit_churn(
        materialize(count_matrix(summary, spec.settled()), "counts"),
        build_count_inputs(spec),
    )


def saved_count_model(
    path: str, summary: DataFrame, spec: ChurnSpec
) -> PipelineModel | None:
    """Load the count model from ``path``. If it does not exist, fit it on ``summary`` and save it there."""
    if FileSystemClient(summary.sparkSession, path).exists(path):
        return PipelineModel.load(path)
    return fit_count_model(summary, spec).save(path)


def score(
    model: PipelineModel | None, anchors: DataFrame, fallback: float | None = None
) -> DataFrame:
    """Add the predicted churn ``probability``, using ``fallback`` if ``model`` is ``None``."""
    if model is None:
        return anchors.withColumn("probability", F.lit(fallback).cast("double"))
    return model.transform(anchors).select(
        *anchors.columns, vector_to_array("probability")[1].alias("probability")
    )


def rank_at_risk(
    model: PipelineModel | None,
    summary: DataFrame,
    first: date,
    last: date,
    spec: ChurnSpec,
) -> DataFrame:
    """Rank the users active from ``first`` through ``last`` by their count model score on their latest active day.

    Returns ``user_id, day, probability, risk_rank``.
    """
    anchors = count_matrix(summary, spec.between(first, last))
    latest = anchors.withColumn(
        "is_latest", F.lead("day").over(user_day_window()).isNull()
    ).filter("is_latest")
    scores = materialize(
        score(model, latest).select("user_id", "day", "probability"), "risk"
    )
    return with_rank(scores, [F.desc("probability"), F.asc("user_id")], "risk_rank")

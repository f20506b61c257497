"""Feature importance from a random forest churn model."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from lapsekit.models.inputs import ModelInput, fit_on_inputs
from lapsekit.models.logistic import count_labels, score
from lapsekit.models.validation import area_under_roc
from lapsekit.session import create_local_dataframe

_SCHEMA = "feature string, action string, family string, lookback int, importance double, rank int, test_auc double"

# Training holds one integer per input and per tree for every row, regardless of how well the stored data compresses.
_CELLS_PER_TASK = 25_000_000


def compute_feature_importance(
    training: DataFrame,
    test: DataFrame,
    inputs: Sequence[ModelInput],
    trees: int = 40,
    depth: int = 7,
    seed: int = 7,
) -> DataFrame:
    """Rank the inputs by impurity-based random forest feature importance.

    Returns ``feature, action, family, lookback, importance, rank, test_auc``. ``test_auc`` is the model's ROC AUC on
    ``test`` and indicates how reliable the ranking is. If ``training`` does not contain both classes, no model is
    fitted and every importance is 0.
    """
    importances, test_auc = [0.0] * len(inputs), None
    if _has_both_classes(training):
        forest = RandomForestClassifier(
            labelCol="churned",
            numTrees=trees,
            maxDepth=depth,
            minInstancesPerNode=10,
            seed=seed,
        )
        model = fit_on_inputs(
            forest, inputs, _repartition_for_training(training, len(inputs) + trees)
        )
        importances = model.stages[-1].featureImportances.toArray().tolist()
        if _has_both_classes(test):
            test_auc = area_under_roc(score(model, test))

    ranked = sorted(
        zip(inputs, importances, strict=True), key=lambda pair: (-pair[1], pair[0].name)
    )
    rows = [
        (
            feature.name,
            feature.action,
            feature.family,
            feature.lookback,
            importance,
            rank,
            test_auc,
        )
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(training.sparkSession, rows, _SCHEMA)


def _repartition_for_training(training: DataFrame, cells_per_row: int) -> DataFrame:
    """Repartition ``training`` if it has too few partitions to stay within ``_CELLS_PER_TASK``."""
    min_partitions = ceil(training.count() * cells_per_row / _CELLS_PER_TASK)
    return (
        training.repartition(min_partitions)
        if min_partitions > training.rdd.getNumPartitions()
        else training
    )


def _has_both_classes(anchors: DataFrame) -> bool:
    n_anchors, n_churned = count_labels(anchors)
    return 0 < n_churned < n_anchors

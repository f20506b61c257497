"""NumPy inference for an MLlib-trained random forest, run inside the task that computes its features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from lapsekit.session import scratch_folder


@dataclass(frozen=True)
class Forest:
    """Flattened node arrays for all trees. Leaves point to themselves, and ``positive`` is the class 1 fraction."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.positive[nodes].mean(axis=1)


def export_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Save a binary classifier and load its nodes as a ``Forest``. Tree count and depth bound the number of nodes."""
    model_dir = scratch_folder(spark, "forest")
    model.save(model_dir)
    nodes = (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "if(leftChild < 0, id, leftChild) AS left",
            "if(rightChild < 0, id, rightChild) AS right",
            "coalesce(try_divide(get(impurityStats, 1), impurityStats[0] + get(impurityStats, 1)), 0) AS positive",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    tree_ids, node_ids, feature, threshold, left, right, positive = (
        column.to_numpy() for column in nodes.columns
    )
    roots = np.flatnonzero(node_ids == 0)
    return Forest(
        roots,
        feature,
        threshold,
        roots[tree_ids] + left,
        roots[tree_ids] + right,
        positive,
    )

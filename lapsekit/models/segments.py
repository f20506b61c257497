"""Behavioural segmentation using k-means on each user's action counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date, is_on_or_before
from lapsekit.models.errors import ConvergenceError
from lapsekit.operators.activity import filter_valid_events
from lapsekit.session import map_concurrently, materialize
from lapsekit.spec import ChurnSpec


def usage_profiles(events: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Build a usage profile for each user who was ever active.

    Returns ``user_id, n_events, lapsed, usage``, where ``usage`` is an array of ``ln(1 + count)`` per action.
    """
    last_active_day = F.max(
        F.when(F.col("action").isin(*spec.activity_actions), to_calendar_date())
    )
    usage_sql = ", ".join(
        f"log1p(count_if(action = '{action}'))" for action in spec.actions
    )
    return (
        filter_valid_events(events)
        .filter(is_on_or_before(spec.last_observed_day))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_events"),
            (last_active_day <= spec.last_settled_day).alias("lapsed"),
            F.expr(f"array({usage_sql})").alias("usage"),
        )
        .filter("lapsed IS NOT NULL")
    )


def segment_users(
    events: DataFrame,
    spec: ChurnSpec,
    n_segments: int = 5,
    restarts: int = 4,
    max_steps: int = 300,
) -> DataFrame:
    """Cluster users by usage profile.

    Returns ``user_id, n_events, lapsed, segment, distance``, where ``distance`` is the Euclidean distance to the
    segment's centroid.

    K-means can converge to a poor local optimum, so it runs ``restarts`` times and the lowest-cost model is kept.
    Raises ``ConvergenceError`` if that model reached ``max_steps`` iterations. If there are fewer distinct profiles
    than segments, some segments are empty.
    """
    profiles = materialize(usage_profiles(events, spec), "profiles").withColumn(
        "features", array_to_vector("usage")
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            "user_id", "n_events", "lapsed", "0 AS segment", "0D AS distance"
        )

    def fit(seed: int) -> KMeansModel:
        # MLlib's block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=n_segments,
            seed=seed,
            maxIter=max_steps,
            tol=5e-3,
            solver="row",
            predictionCol="segment",
        )
        return kmeans.fit(profiles)

    best_model = min(
        map_concurrently(events.sparkSession, fit, range(restarts)),
        key=lambda m: m.summary.trainingCost,
    )
    if best_model.summary.numIter >= max_steps:
        raise ConvergenceError("k-means", max_steps)
    clustered = best_model.transform(profiles)

    dims = range(len(spec.actions))
    centroids = clustered.groupBy("segment").agg(
        F.array(*[F.avg(F.col("usage")[dim]) for dim in dims]).alias("mean")
    )
    distance = f"sqrt({' + '.join(f'pow(usage[{dim}] - mean[{dim}], 2)' for dim in dims)}) AS distance"
    # The centroids are safe to broadcast: there is only one row per segment.
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        "user_id", "n_events", "lapsed", "segment", distance
    )

"""Reports on feature distributions and their relationship to churn. Each report takes a summary DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lapsekit.functions.bands import BUCKET_LOWER_BOUNDS, bucketize
from lapsekit.functions.moments import (
    LEGACY_DIGITS_SCALE,
    EPOCH_SECONDS_SCALE,
    time_variance,
)
from lapsekit.operators.calendar import (
    build_date_spine,
    cross_join_values,
    build_report_keys,
)
from lapsekit.operators.features import (
    compute_action_recency,
    get_count_columns,
    count_matrix,
    compute_window_features,
)
from lapsekit.operators.lookbacks import LookbackGrid
from lapsekit.operators.summary import N_EVENTS, Measure, time_sums
from lapsekit.session import materialize, create_local_dataframe
from lapsekit.spec import ALL_HISTORY, ChurnSpec

_FEATURE_KEY = ["action", "lookback"]


def _fill_missing_feature_keys(report: DataFrame, spec: ChurnSpec) -> DataFrame:
    return build_report_keys(
        report.sparkSession, action=spec.actions, lookback=spec.lookbacks
    ).join(report, _FEATURE_KEY, "left")


def churn_lift_by_action(summary: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compare the churn rates of settled labels with and without each action in each lookback window.

    Returns ``action, lookback, n_done, n_not_done, churn_rate_done, churn_rate_not_done, lift``.
    """
    # A window contains an action if and only if it contains the latest occurrence, so recency covers every lookback.
    days_since = F.least("days_since", F.lit(max(spec.lookbacks) + 1)).alias(
        "days_since"
    )
    histogram = (
        compute_action_recency(summary, spec.settled())
        .groupBy("action", "has_done", days_since)
        .agg(F.count("*").alias("n"), F.sum("churned").alias("n_churned"))
    )
    in_window = F.expr(
        f"has_done = 1 AND (lookback = {ALL_HISTORY} OR days_since <= lookback)"
    )
    groups = {"done": in_window, "not_done": ~in_window}
    sizes = {
        name: F.sum(F.when(condition, F.col("n"))) for name, condition in groups.items()
    }
    rates = {
        name: F.sum(F.when(condition, F.col("n_churned"))) / sizes[name]
        for name, condition in groups.items()
    }
    report = (
        cross_join_values(histogram, lookback=spec.lookbacks)
        .groupBy(*_FEATURE_KEY)
        .agg(
            *[size.alias(f"n_{name}") for name, size in sizes.items()],
            *[rate.alias(f"churn_rate_{name}") for name, rate in rates.items()],
        )
    )
    report = _fill_missing_feature_keys(report, spec).fillna(
        0, subset=["n_done", "n_not_done"]
    )
    return report.withColumn(
        "lift", F.try_divide("churn_rate_done", "churn_rate_not_done")
    )


def feature_correlations(summary: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compute pairwise Pearson correlations among ``churned`` and the log-transformed counts, over settled labels.

    Returns ``name_a, name_b, n_anchors, correlation``; the correlation is null where either variable is constant.
    """
    names = sorted(["churned", *get_count_columns(spec)])
    values_sql = ", ".join(
        name if name == "churned" else f"ln(1 + {name})" for name in names
    )
    variables_df = materialize(
        count_matrix(summary, spec.settled()).selectExpr(
            f"array({values_sql}) AS variables"
        ),
        "variables",
    )
    vectors_df = variables_df.select(array_to_vector("variables").alias("variables"))

    n_anchors = variables_df.count()
    coefficients = {}
    if n_anchors > 1:
        min_values, max_values = vectors_df.select(
            Summarizer.metrics("min", "max").summary(F.col("variables"))
        ).first()[0]
        corr_matrix = Correlation.corr(vectors_df, "variables").first()[0]
        non_constant = [
            index
            for index in range(len(names))
            if min_values[index] < max_values[index]
        ]
        coefficients = {
            (names[a], names[b]): float(corr_matrix[a, b])
            for a, b in combinations(non_constant, 2)
        }
    rows = [
        (*pair, n_anchors, coefficients.get(pair)) for pair in combinations(names, 2)
    ]
    return create_local_dataframe(
        summary.sparkSession,
        rows,
        "name_a string, name_b string, n_anchors bigint, correlation double",
    )


def feature_drift(
    summary: DataFrame,
    spec: ChurnSpec,
    lookback: int = 28,
    bins: Sequence[int] = BUCKET_LOWER_BOUNDS,
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each action's count, with the first month as baseline.

    ``bins`` are lower bounds. Add-one smoothing keeps every bin's share above zero.
    Returns ``month, action, n_anchors, n_zero, drift``.
    """
    month = F.trunc("day", "month").alias("month")
    counts_df = compute_window_features(
        summary, replace(spec, lookbacks=(lookback,)), ["count"]
    )
    histogram = (
        counts_df.withColumn("bin", bucketize(F.col("n_events"), bins))
        .groupBy(month, "action")
        .agg(
            F.count("*").alias("n_anchors"),
            F.count_if(F.col("n_events") == 0).alias("n_zero"),
            *[
                F.count_if(F.col("bin") == lower_bound).alias(f"from_{lower_bound}")
                for lower_bound in bins
            ],
        )
    )
    months_df = (
        build_date_spine(summary.sparkSession, spec.start, spec.end)
        .select(month)
        .distinct()
    )
    dense_histogram = (
        cross_join_values(months_df, action=spec.actions)
        .join(histogram, ["month", "action"], "left")
        .fillna(0)
    )

    shares = [
        (F.col(f"from_{lower_bound}") + 1) / (F.col("n_anchors") + len(bins))
        for lower_bound in bins
    ]
    baselines = [
        F.first(share).over(Window.partitionBy("action").orderBy("month"))
        for share in shares
    ]
    psi = reduce(
        add, [(p - q) * F.ln(p / q) for p, q in zip(shares, baselines, strict=True)]
    )
    return dense_histogram.select(
        "month", "action", "n_anchors", "n_zero", psi.alias("drift")
    )


def _sum_label_counts(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.sum("n_anchors").alias("n_anchors"), F.sum("n_churned").alias("n_churned")
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset with each later action in its basket, then aggregate by itemset and remaining suffix."""
    exploded_df = prefixes.select("*", F.posexplode("rest").alias("place", "action"))
    itemset = F.array_append("actions", F.col("action"))
    suffix = F.slice("rest", F.col("place") + 2, F.size("rest"))
    return _sum_label_counts(
        exploded_df.groupBy(itemset.alias("actions"), suffix.alias("rest"))
    )


def churn_action_sets(
    summary: DataFrame, spec: ChurnSpec, lookback: int = 28, min_percent: int = 1
) -> DataFrame:
    """Mine itemsets of actions within ``lookback`` days whose support is at least ``min_percent`` of settled labels.

    Returns ``actions, n_anchors, n_churned, churn_rate``. Identical baskets are pre-aggregated. Each pass then extends
    the itemsets by one action and prunes the infrequent ones, so the cost scales with the size of the result.
    """
    actions = sorted(spec.actions)
    window_spec = replace(spec.settled(), lookbacks=(lookback,), compat=False)
    items = [
        F.when(F.col(count_col) > 0, action)
        for action, count_col in zip(
            actions, get_count_columns(window_spec, actions), strict=True
        )
    ]
    baskets = count_matrix(summary, window_spec).groupBy(
        F.array_compact(F.array(*items)).alias("rest")
    )
    baskets = materialize(
        baskets.agg(
            F.count("*").alias("n_anchors"), F.sum("churned").alias("n_churned")
        ),
        "baskets",
    )
    n_baskets = baskets.agg(F.sum("n_anchors")).first()[0] or 0

    prefixes = baskets.withColumn("actions", F.array().cast("array<string>"))
    frequent_itemsets = []
    while not frequent_itemsets or not prefixes.isEmpty():
        candidates = materialize(_extend_itemsets(prefixes), "action-sets")
        frequent_itemsets.append(
            _sum_label_counts(candidates.groupBy("actions")).filter(
                F.col("n_anchors") * 100 >= n_baskets * min_percent
            )
        )
        prefixes = candidates.filter(F.size("rest") > 0).join(
            frequent_itemsets[-1], "actions", "left_semi"
        )
    churn_rate = F.col("n_churned") / F.col("n_anchors")
    return reduce(DataFrame.union, frequent_itemsets).withColumns(
        {"actions": F.array_join("actions", ","), "churn_rate": churn_rate}
    )


def feature_quantiles(
    summary: DataFrame,
    spec: ChurnSpec,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of each count's positive values, with a relative rank error of at most ``1 / accuracy``.

    Returns ``action, lookback, percentile, n_positive, estimate``.
    """
    estimates = F.percentile_approx(
        "n_events", [percent / 100 for percent in percentiles], accuracy
    )
    report = (
        compute_window_features(summary, spec, ["count"])
        .filter("n_events > 0")
        .groupBy(*_FEATURE_KEY)
        .agg(F.count("*").alias("n_positive"), estimates.alias("estimates"))
    )
    return (
        _fill_missing_feature_keys(report, spec)
        .fillna(0, subset=["n_positive"])
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("position", "percentile")
        )
        .selectExpr(
            *_FEATURE_KEY, "percentile", "n_positive", "estimates[position] AS estimate"
        )
    )


def compat_differences(summary: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Count the values that differ between the legacy and corrected features.

    Counts differ where the window is empty, and variances differ where its events span more than one calendar minute.
    Returns ``action, lookback, n_anchors, n_count_changed, n_variance_changed, max_variance_ratio``.
    """
    sums = {
        scale: time_sums(scale) for scale in (LEGACY_DIGITS_SCALE, EPOCH_SECONDS_SCALE)
    }
    first_minute, last_minute = (
        f"hour({ts}) * 60 + minute({ts})" for ts in ("min(first_ts)", "max(last_ts)")
    )
    minute_span = Measure(
        "minutes_at_least", f"IF({first_minute} = {last_minute}, 1, 2)", is_count=True
    )
    grid = LookbackGrid(
        spec.actions,
        spec.lookbacks,
        [N_EVENTS, minute_span, *sums[LEGACY_DIGITS_SCALE], *sums[EPOCH_SECONDS_SCALE]],
    )
    measures_df = grid.as_rows(grid.at_active_days(summary, spec))

    legacy_variance, corrected_variance = (
        time_variance("n_events", total.name, sum_squares.name)
        for total, sum_squares in sums.values()
    )
    counts = {
        "n_anchors": F.count("*"),
        "n_count_changed": F.count_if(F.col("n_events") == 0),
        "n_variance_changed": F.count("ratio"),
    }
    report = (
        measures_df.withColumn(
            "ratio",
            F.expr(
                f"IF(minutes_at_least > 1, {legacy_variance} / {corrected_variance}, NULL)"
            ),
        )
        .groupBy(*_FEATURE_KEY)
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max("ratio").alias("max_variance_ratio"),
        )
    )
    return _fill_missing_feature_keys(report, spec).fillna(0, subset=list(counts))

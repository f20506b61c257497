"""The four feature families for each user and action: event count, recency, and mean and variance of event time.

The feature builders take a summary. If ``labels`` is given, features are computed as of those labels. Otherwise the
labels are derived from the summary in the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.moments import time_mean, get_time_scale, time_variance
from lapsekit.operators.labels import LABEL_COLUMNS, LABEL_KEY
from lapsekit.operators.lookbacks import LookbackGrid
from lapsekit.operators.summary import LAST_TS, N_EVENTS, Measure, time_sums
from lapsekit.spec import ALL_HISTORY, ChurnSpec

FEATURE_KEY = (*LABEL_KEY, "action", "lookback")
FAMILIES = ("count", "last", "mean", "variance")


@dataclass(frozen=True)
class Statistic:
    """A feature computed from window totals. ``formula`` takes one column name per measure and returns SQL."""

    column: str
    measures: Sequence[Measure]
    formula: Callable[..., str]

    @property
    def from_totals(self) -> str:
        """The aliased SQL expression for this statistic, for rows with window totals named after their measures."""
        return f"{self.formula(*[measure.name for measure in self.measures])} AS {self.column}"


def get_statistic(family: str, spec: ChurnSpec) -> Statistic:
    """Return the statistic for a feature family.

    For an empty window, ``last_ts`` is null and the other values are 0, except that the count is 1 in legacy mode.
    """
    scale = get_time_scale(spec.compat)
    time_sum, sum_of_squares = time_sums(scale)
    return {
        "count": Statistic(
            "n_events", [N_EVENTS], lambda n: f"greatest({n}, 1)" if spec.compat else n
        ),
        "last": Statistic("last_ts", [LAST_TS], lambda last_ts: last_ts),
        "mean": Statistic(
            "time_mean", [N_EVENTS, time_sum], lambda *sums: time_mean(*sums, scale)
        ),
        "variance": Statistic(
            "time_variance", [N_EVENTS, time_sum, sum_of_squares], time_variance
        ),
    }[family]


def get_required_measures(families: Sequence[str], spec: ChurnSpec) -> list[Measure]:
    """Return the distinct measures required by the given families."""
    return list(
        dict.fromkeys(
            measure
            for family in families
            for measure in get_statistic(family, spec).measures
        )
    )


def feature_name(action: str, family: str, lookback: int | None = None) -> str:
    """Return a feature's column name, such as ``ed20_count_7`` or ``ed20_last``."""
    return f"{action}_{family}" if lookback is None else f"{action}_{family}_{lookback}"


def _attach_anchor_totals(
    grid: LookbackGrid, summary: DataFrame, spec: ChurnSpec, labels: DataFrame | None
) -> DataFrame:
    return (
        grid.at_active_days(summary, spec)
        if labels is None
        else grid.at_anchors(summary, labels)
    )


def _build_recency_expressions(last_ts: str) -> dict[str, str]:
    return {
        "has_done": f"CAST({last_ts} IS NOT NULL AS INT)",
        "days_since": f"datediff(day, coalesce(CAST({last_ts} AS DATE), first_day))",
    }


def _build_window_rows(
    grid: LookbackGrid,
    anchor_totals: DataFrame,
    families: Sequence[str],
    spec: ChurnSpec,
) -> DataFrame:
    feature_exprs = [get_statistic(family, spec).from_totals for family in families]
    return grid.as_rows(anchor_totals).selectExpr(
        *FEATURE_KEY, *feature_exprs, "churned"
    )


def _build_recency_rows(grid: LookbackGrid, anchor_totals: DataFrame) -> DataFrame:
    recency_exprs = [
        f"{expr} AS {name}"
        for name, expr in _build_recency_expressions("last_ts").items()
    ]
    return grid.as_rows(anchor_totals).selectExpr(
        *LABEL_KEY, "action", "last_ts", *recency_exprs, "churned"
    )


def get_family_actions(family: str, spec: ChurnSpec) -> Sequence[str]:
    """Return the actions for which a family's outputs are stored."""
    return spec.mean_actions if family == "mean" and spec.mean_actions else spec.actions


def _get_stored_outputs(family: str, spec: ChurnSpec) -> dict[tuple, dict[str, str]]:
    """Map each ``(action, lookback)`` of a family, or each ``(action,)`` for ``last``, to its output columns."""
    output_keys = product(
        get_family_actions(family, spec),
        *([] if family == "last" else [spec.lookbacks]),
    )
    return {key: get_output_columns(family, spec, *key) for key in output_keys}


def build_labelled_features(summary: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Build the label panel with every stored feature as a column. Use ``select_family_rows`` to extract a family."""
    outputs = [
        columns
        for family in FAMILIES
        for columns in _get_stored_outputs(family, spec).values()
    ]
    feature_columns = [name for columns in outputs for name in columns.values()]
    return feature_matrix(summary, spec).select(*LABEL_COLUMNS, *feature_columns)


def select_family_rows(features: DataFrame, family: str, spec: ChurnSpec) -> DataFrame:
    """Unpivot one family's columns from ``build_labelled_features`` into rows, without recomputing any values."""
    outputs = _get_stored_outputs(family, spec)
    position = F.col("position")
    key_values = zip(("action", "lookback"), zip(*outputs, strict=True), strict=False)
    key_columns = [
        F.lit(list(values))[position].alias(key) for key, values in key_values
    ]
    column_mappings = list(outputs.values())
    arrays = {
        name: F.array(*[columns[name] for columns in column_mappings]).alias(name)
        for name in column_mappings[0]
    }
    packed = features.select(*LABEL_KEY, "churned", *arrays.values())
    exploded = packed.select(
        "*", F.explode(F.lit(list(range(len(outputs))))).alias("position")
    )
    return exploded.select(
        *LABEL_KEY,
        *key_columns,
        *[F.col(name)[position].alias(name) for name in arrays],
        "churned",
    )


def compute_window_features(
    summary: DataFrame,
    spec: ChurnSpec,
    families: Sequence[str] = FAMILIES,
    labels: DataFrame | None = None,
    actions: Sequence[str] | None = None,
) -> DataFrame:
    """Compute features in long format, with one row per label, action and lookback.

    Returns ``day, user_id, action, lookback``, one column per family, and ``churned``. The family columns are
    ``n_events``, ``last_ts``, ``time_mean`` and ``time_variance`` (population variance).
    """
    grid = LookbackGrid(
        actions or spec.actions, spec.lookbacks, get_required_measures(families, spec)
    )
    return _build_window_rows(
        grid, _attach_anchor_totals(grid, summary, spec, labels), families, spec
    )


def compute_action_recency(
    summary: DataFrame,
    spec: ChurnSpec,
    labels: DataFrame | None = None,
    actions: Sequence[str] | None = None,
) -> DataFrame:
    """Compute recency per label and action: ``day, user_id, action, last_ts, has_done, days_since, churned``.

    If the user never performed the action before that day, ``days_since`` counts from their first active day.
    """
    grid = LookbackGrid(actions or spec.actions, [ALL_HISTORY], [LAST_TS])
    return _build_recency_rows(grid, _attach_anchor_totals(grid, summary, spec, labels))


def feature_matrix(
    summary: DataFrame,
    spec: ChurnSpec,
    families: Sequence[str] = FAMILIES,
    labels: DataFrame | None = None,
    actions: Sequence[str] | None = None,
) -> DataFrame:
    """Build the wide training table: the columns of ``labels`` (by default, the label panel) plus all features.

    Counts, means and variances are named ``<action>_<family>_<lookback>``. The ``last`` family has no lookback and
    produces ``<action>_last``, ``<action>_has_done`` and ``<action>_days_since``.
    """
    grid = LookbackGrid(
        actions or spec.actions,
        sorted({ALL_HISTORY, *spec.lookbacks}),
        get_required_measures(families, spec),
    )

    def build_feature_expressions(action: str, family: str) -> dict[str, str]:
        if family == "last":
            last_ts = grid.column(action, ALL_HISTORY, LAST_TS)
            return {
                feature_name(action, name): expr
                for name, expr in {
                    "last": last_ts,
                    **_build_recency_expressions(last_ts),
                }.items()
            }
        statistic = get_statistic(family, spec)
        return {
            feature_name(action, family, days): statistic.formula(
                *[grid.column(action, days, m) for m in statistic.measures]
            )
            for days in spec.lookbacks
        }

    (first_name, first_expr), *other_features = [
        feature
        for action in grid.actions
        for family in families
        for feature in build_feature_expressions(action, family).items()
    ]
    feature_exprs = [
        f"{expr} AS {name}"
        for name, expr in [
            (first_name, _exclude_from_codegen(first_expr)),
            *other_features,
        ]
    ]
    if labels is None:
        anchor_totals = grid.at_active_days(
            summary, spec, with_plan="plan" in summary.columns
        )
        label_columns = [
            name for name in LABEL_COLUMNS if name in anchor_totals.columns
        ]
    else:
        anchor_totals, label_columns = grid.at_anchors(summary, labels), [
            f"`{name}`" for name in labels.columns
        ]
    return grid.as_columns(anchor_totals).selectExpr(*label_columns, *feature_exprs)


def get_output_columns(
    family: str, spec: ChurnSpec, action: str, lookback: int | None = None
) -> dict[str, str]:
    """Map each value column of a feature output to its source column in ``feature_matrix``."""
    if family == "last":
        return {
            "last_ts": f"{action}_last",
            "has_done": f"{action}_has_done",
            "days_since": f"{action}_days_since",
        }
    return {get_statistic(family, spec).column: feature_name(action, family, lookback)}


def _exclude_from_codegen(expr: str) -> str:
    """Wrap an expression in an identity lambda to exclude its projection from whole-stage code generation.

    Whole-stage codegen would put dozens of expressions into one method, too large for the JVM to optimise or even to
    load. Spark's regular expression codegen splits them across methods.
    """
    return f"transform(array({expr}), value -> value)[0]"


def get_count_columns(
    spec: ChurnSpec, actions: Sequence[str] | None = None
) -> list[str]:
    """Return the feature column names of ``count_matrix``, in order."""
    return [
        feature_name(action, "count", days)
        for action in actions or spec.actions
        for days in spec.lookbacks
    ]


def count_matrix(
    summary: DataFrame, spec: ChurnSpec, actions: Sequence[str] | None = None
) -> DataFrame:
    """Return labels with count features: ``day, user_id, churned`` and each ``<action>_count_<lookback>``."""
    return feature_matrix(summary.drop("plan"), spec, ["count"], actions=actions).drop(
        "first_day"
    )

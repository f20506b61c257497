"""Point-in-time aggregates for all actions and lookbacks in a single pass.

An *anchor* is a ``(user_id, day)`` at which features are computed. Joining anchors to earlier events would cost
O(anchors * events) per user. Instead, the summary is aggregated by day into running totals, and a window's total is
the difference between the running totals at its two boundaries. This takes two shuffles and no join, and the work
per day is independent of the lookback length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.operators.labels import LABEL_KEY, churned, is_in_label_range
from lapsekit.operators.summary import N_EVENTS, Measure, action_index, explode_actions
from lapsekit.spec import ALL_HISTORY, ChurnSpec

_USER_DAY_WINDOW = "PARTITION BY user_id ORDER BY day_number"


@dataclass(frozen=True)
class LookbackGrid:
    """Computes a total for every combination of action, lookback and measure.

    ``at_active_days`` or ``at_anchors`` attaches running totals to the anchors, and ``as_rows`` or ``as_columns``
    converts them to window totals. A window ends on the day before its anchor. For an empty window, counts are 0 and
    all other totals are null.
    """

    actions: Sequence[str]
    lookbacks: Sequence[int]
    measures: Sequence[Measure]

    def at_active_days(
        self,
        summary: DataFrame,
        spec: ChurnSpec,
        counts_as_active: Column | None = None,
        with_plan: bool = False,
    ) -> DataFrame:
        """Compute running totals and labels in one pass for every active user-day in the range.

        The label columns are ``day, user_id, first_day, churned``. ``with_plan`` adds the day's latest ``plan``.
        ``summary`` must include the activity actions. Any of their rows marks a day as active, unless excluded by the
        ``counts_as_active`` predicate.
        """
        is_activity = F.col("action").isin(*spec.activity_actions)
        if counts_as_active is not None:
            is_activity &= counts_as_active
        filtered_summary = summary.filter(F.col("day") <= spec.last_day + spec.grace)
        running_totals = self._running_totals(
            filtered_summary, is_activity, with_plan=with_plan
        ).selectExpr(
            "anchor_day AS day",
            "user_id",
            f"min(anchor_day) OVER ({_USER_DAY_WINDOW}) AS first_day",
            f"lead(anchor_day) IGNORE NULLS OVER ({_USER_DAY_WINDOW}) AS next_day",
            *(["plan"] if with_plan else []),
            *self._looking_back(),
        )
        return (
            running_totals.filter(is_in_label_range(spec))
            .withColumn("churned", churned(spec))
            .drop("next_day")
        )

    def at_anchors(self, summary: DataFrame, anchors: DataFrame) -> DataFrame:
        """Attach running totals to ``anchors``, such as a stored label panel, preserving all of its columns."""
        anchor_aliases = {
            name: f"anchor_{index}"
            for index, name in enumerate(anchors.columns)
            if name not in LABEL_KEY
        }
        filtered_summary = summary.filter(F.col("action").isin(*self.actions))
        combined = filtered_summary.unionByName(
            anchors.withColumnsRenamed(anchor_aliases), allowMissingColumns=True
        )
        running_totals = self._running_totals(
            combined, F.col("action").isNull(), list(anchor_aliases.values())
        )
        anchor_exprs = [
            f"{anchor_aliases.get(name, name)} AS `{name}`" for name in anchors.columns
        ]
        anchor_totals = running_totals.selectExpr(
            "anchor_day", *anchor_exprs, *self._looking_back()
        )
        return anchor_totals.filter("anchor_day IS NOT NULL").drop("anchor_day")

    def as_rows(self, anchor_totals: DataFrame) -> DataFrame:
        """Return totals in long format: one row per anchor, ``action`` and ``lookback``, with a column per measure."""
        stack_args = ", ".join(
            f"{days}, {_totals_before_start_sql(days)}" for days in self.lookbacks
        )
        windows = anchor_totals.selectExpr(
            "*",
            f"stack({len(self.lookbacks)}, {stack_args}) AS (lookback, before_start)",
        )
        total_exprs = [
            f"{_window_total_sql(measure, 'position', 'before_start')} AS {measure.name}"
            for measure in self.measures
        ]
        exploded = windows.select("*", explode_actions(self.actions))
        return exploded.selectExpr(
            *self._anchor_columns(anchor_totals), "action", "lookback", *total_exprs
        )

    def as_columns(self, anchor_totals: DataFrame) -> DataFrame:
        """Return totals in wide format: one row per anchor, with a column per action, lookback and measure."""
        total_exprs = [
            f"{_window_total_sql(measure, position, _totals_before_start_sql(days))} AS {self.column(action, days, measure)}"
            for (position, action), days, measure in product(
                enumerate(self.actions), self.lookbacks, self.measures
            )
        ]
        return anchor_totals.selectExpr(
            *self._anchor_columns(anchor_totals), *total_exprs
        )

    @staticmethod
    def column(action: str, lookback: int, measure: Measure) -> str:
        """Return the column name that ``as_columns`` uses for a total."""
        return f"{action}__{measure.name}__{lookback}"

    def _running_totals(
        self,
        summary: DataFrame,
        is_anchor: Column,
        passthrough_columns: Sequence[str] = (),
        with_plan: bool = False,
    ) -> DataFrame:
        """Return one row per user-day, where ``so_far`` is an array of each action's running totals through that day.

        ``anchor_day`` is set if any row for the day satisfies ``is_anchor``; ``plan`` comes from the latest such row.
        ``passthrough_columns`` come from the rows with a null action.
        """
        required_measures = list(self.measures)
        if N_EVENTS not in required_measures and not all(
            measure.is_count for measure in required_measures
        ):
            required_measures.append(N_EVENTS)
        # Grouping by plan keeps the event-level aggregation a hash aggregate; a window then selects the latest plan.
        plan_columns = ["plan"] if with_plan else []
        daily_totals = summary.groupBy(
            "user_id",
            "day",
            action_index(self.actions).alias("position"),
            *plan_columns,
        ).agg(
            F.unix_date("day").alias("day_number"),
            F.max(F.when(is_anchor, F.col("day"))).alias("anchor_day"),
            *(
                [F.max(F.when(is_anchor, F.col("last_ts"))).alias("anchor_ts")]
                if with_plan
                else []
            ),
            *[F.max(name).alias(name) for name in passthrough_columns],
            *[
                F.expr(measure.daily).alias(measure.name)
                for measure in required_measures
            ],
        )

        # Repartition by user once so that this window and all later ones share a single shuffle.
        action_window = Window.partitionBy("user_id", "position").orderBy(
            "day", *plan_columns
        )
        action_window = action_window.rowsBetween(Window.unboundedPreceding, 0)
        running_columns = [
            measure.combine(measure.name).over(action_window).alias(measure.name)
            for measure in required_measures
        ]
        running_totals = daily_totals.repartition("user_id").withColumn(
            "running", F.struct(*running_columns)
        )

        # Forward-fill each action's running totals so that the last row of a day holds the totals for all actions.
        window_spec = ", ".join(
            [_USER_DAY_WINDOW, "position NULLS LAST", *plan_columns]
        )
        cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        forward_fill_exprs = [
            f"last(IF(position = {n}, running, NULL)) IGNORE NULLS {cumulative_window}"
            for n in range(len(self.actions))
        ]
        return running_totals.selectExpr(
            *LABEL_KEY,
            "day_number",
            *passthrough_columns,
            *(
                [f"(max(struct(anchor_ts, plan)) {cumulative_window}).plan AS plan"]
                if with_plan
                else []
            ),
            f"IF(max(anchor_day) {cumulative_window} = day, day, NULL) AS anchor_day",
            f"array({', '.join(forward_fill_exprs)}) AS so_far",
            f"lead(day) OVER ({window_spec}) AS day_of_next_row",
        ).filter("day_of_next_row IS DISTINCT FROM day")

    @property
    def _reaches(self) -> list[int]:
        return sorted({0, *self.lookbacks})

    def _looking_back(self) -> list[str]:
        """For each offset in ``_reaches``, return SQL for the running totals over rows more than that many days old."""
        return [
            f"last(so_far) OVER ({_USER_DAY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {days + 1} PRECEDING) AS {_totals_before_column(days)}"
            for days in self._reaches
        ]

    def _anchor_columns(self, anchor_totals: DataFrame) -> list[str]:
        return [
            f"`{name}`"
            for name in anchor_totals.columns
            if name not in map(_totals_before_column, self._reaches)
        ]


def _totals_before_column(days: int) -> str:
    return f"totals_before_{days}"


def _totals_before_start_sql(lookback: int) -> str:
    """Return SQL for the running totals before a window starts, or a null of the same type for ``ALL_HISTORY``."""
    return (
        f"IF(FALSE, {_totals_before_column(0)}, NULL)"
        if lookback == ALL_HISTORY
        else _totals_before_column(lookback)
    )


def _window_total_sql(
    measure: Measure, position: int | str, totals_before_start: str
) -> str:
    """Return SQL for the window total of the action at ``position``, given the running totals before the window."""
    end_total, start_total = (
        f"{totals}[{position}].{measure.name}"
        for totals in (_totals_before_column(0), totals_before_start)
    )
    if measure.is_count:
        return f"coalesce({end_total}, 0) - coalesce({start_total}, 0)"
    window_total = (
        f"{end_total} - coalesce({start_total}, 0)"
        if measure.combine is F.sum
        else end_total
    )
    return f"IF({_window_total_sql(N_EVENTS, position, totals_before_start)} > 0, {window_total}, NULL)"

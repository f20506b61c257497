"""Point-in-time feature snapshots as of the start of a given day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date, is_between_dates
from lapsekit.operators.activity import filter_valid_events
from lapsekit.operators.calendar import cross_join_values
from lapsekit.operators.features import FAMILIES, get_required_measures, get_statistic
from lapsekit.operators.labels import LABEL_KEY
from lapsekit.operators.lookbacks import LookbackGrid
from lapsekit.operators.summary import SUMMARY_KEY, Measure
from lapsekit.spec import ALL_HISTORY, ChurnSpec


def scoring_snapshot(summary: DataFrame, day: date, spec: ChurnSpec) -> DataFrame:
    """Compute features as of the start of ``day`` for all non-churned users, whether or not they are active that day.

    Returns ``user_id, action, lookback, last_active_day, n_events, last_ts, time_mean, time_variance``. Each user has
    a single anchor, so grouped aggregates replace window functions.
    """
    history = summary.filter(F.col("day") < day)
    recent_activity = history.filter(
        F.col("action").isin(*spec.activity_actions)
        & (F.col("day") >= day - spec.grace)
    )
    retained_users = recent_activity.groupBy("user_id").agg(
        F.max("day").alias("last_active_day")
    )

    key_columns = ["user_id", "action", "lookback"]
    measures = get_required_measures(FAMILIES, spec)
    in_window = (F.col("lookback") == ALL_HISTORY) | (
        F.datediff(F.lit(day), "day") <= F.col("lookback")
    )
    daily_totals = history.groupBy(*SUMMARY_KEY).agg(
        *[F.expr(measure.daily).alias(measure.name) for measure in measures]
    )
    grouped = (
        cross_join_values(daily_totals, lookback=spec.lookbacks)
        .filter(in_window)
        .groupBy(*key_columns)
    )
    totals = grouped.agg(
        *[measure.combine(measure.name).alias(measure.name) for measure in measures]
    )

    snapshot = cross_join_values(
        retained_users, action=spec.actions, lookback=spec.lookbacks
    ).join(totals, key_columns, "left")
    feature_exprs = [get_statistic(family, spec).from_totals for family in FAMILIES]
    return snapshot.fillna(0, subset=["n_events"]).selectExpr(
        *key_columns, "last_active_day", *feature_exprs
    )


def point_in_time_counts(
    events: DataFrame, spec: ChurnSpec, lookback: int = 28
) -> DataFrame:
    """Count events in the ``lookback`` days before each active day, with and without late-arriving events.

    ``events`` must have a ``received`` column, which is null for events that were always available.
    Returns ``day, user_id, action, n_known, n_final``, where ``n_known`` is the count as of the start of the day.
    """

    # Each event adds 1 from the day after it occurs (n_final) or arrives (n_known), and -1 when it leaves the window.
    def build_delta(day: Column, known_delta: int, final_delta: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(known_delta).alias("n_known"),
            F.lit(final_delta).alias("n_final"),
        )

    expiry_day = F.date_add(to_calendar_date(), lookback)
    arrival_day = F.least(
        F.greatest(to_calendar_date(), to_calendar_date("received")), expiry_day
    )
    deltas = (
        filter_valid_events(events)
        .filter(is_between_dates(spec.start - timedelta(days=lookback), spec.last_day))
        .select(
            "user_id",
            "action",
            F.inline(
                F.array(
                    build_delta(to_calendar_date(), 0, 1),
                    build_delta(arrival_day, 1, 0),
                    build_delta(expiry_day, -1, -1),
                )
            ),
        )
    )
    grid = LookbackGrid(
        spec.actions,
        [ALL_HISTORY],
        [Measure.count("n_known"), Measure.count("n_final")],
    )
    totals = grid.at_active_days(deltas, spec, counts_as_active=F.col("n_final") > 0)
    return grid.as_rows(totals).select(*LABEL_KEY, "action", "n_known", "n_final")

"""Event-time windows that start or end at an exact timestamp instead of at midnight.

Full hours are read from hourly totals, which use map-side aggregation. Individual events are needed only in a window's
boundary hours. They are keyed by user *and hour* to mitigate skew, so a high-volume account is spread over as many
tasks as it has hours.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_hour,
    is_between_dates,
    add_days,
    seconds_between,
    is_on_or_before,
)
from lapsekit.operators.activity import (
    filter_activity_events,
    filter_valid_events,
    first_seen,
)
from lapsekit.operators.calendar import cross_join_values
from lapsekit.operators.summary import action_index, explode_actions
from lapsekit.session import materialize
from lapsekit.spec import ALL_HISTORY, ChurnSpec

_USER_HOUR_KEY = ["user_id", "hour"]

# These rows are about 30x larger in memory than in a shuffle, so partitions are sized by row count, not by bytes.
_EVENTS_PER_TASK = 500_000
_PROBES_PER_TASK = 100_000


def _estimate_partition_count(events: DataFrame, probes: DataFrame) -> int | None:
    """Return a partition count that bounds the rows per task, or ``None`` if everything fits in a single task."""
    n_tasks = ceil(
        max(events.count() / _EVENTS_PER_TASK, probes.count() / _PROBES_PER_TASK)
    )
    return (
        max(n_tasks, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        if n_tasks > 1
        else None
    )


def _repartition_if_needed(
    df: DataFrame, key_cols: Sequence[str], n_partitions: int | None
) -> DataFrame:
    return df.repartition(n_partitions, *key_cols) if n_partitions else df


def _select_events_with_hour(events: DataFrame) -> DataFrame:
    return filter_valid_events(events).select(
        "user_id", truncate_to_hour().alias("hour"), "action", "ts"
    )


def _aggregate_hourly(events: DataFrame, ts_agg: Column) -> DataFrame:
    """Aggregate to one row per user, hour and action, with the event count as ``n`` and ``ts_agg`` as ``ts``."""
    return (
        _select_events_with_hour(events)
        .groupBy(*_USER_HOUR_KEY, "action")
        .agg(ts_agg.alias("ts"), F.count("*").alias("n"))
    )


def _aggregate_by_timestamp(
    events: DataFrame, user_hours: DataFrame, n_partitions: int | None
) -> DataFrame:
    """Count events per user, hour, action and timestamp, restricted to ``user_hours``."""
    # Spark repeats a semi join for every action table, sorting user_hours each time. Since user_hours is distinct,
    # large inputs use an inner join, which returns the same rows with a single sort.
    matched = _select_events_with_hour(events).join(
        user_hours, _USER_HOUR_KEY, "inner" if n_partitions else "left_semi"
    )
    return matched.groupBy(*_USER_HOUR_KEY, "action", "ts").agg(F.count("*").alias("n"))


def _get_distinct_user_hours(df: DataFrame, n_partitions: int | None) -> DataFrame:
    return _repartition_if_needed(
        df.select("user_id", truncate_to_hour().alias("hour")),
        _USER_HOUR_KEY,
        n_partitions,
    ).distinct()


def newcomers(events: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Return ``user_id, first_ts`` for users first active in the date range, materialized to avoid recomputation."""
    first_activity = first_seen(
        filter_valid_events(filter_activity_events(events, spec)).filter(
            is_on_or_before(spec.last_day)
        )
    )
    return materialize(
        first_activity.filter(is_between_dates(spec.start, spec.last_day, "first_ts")),
        "newcomers",
    )


def get_early_events(
    events: DataFrame, new_users: DataFrame, spec: ChurnSpec, window_days: Sequence[int]
) -> DataFrame:
    """Return each new user's events within the longest of ``window_days``, measured in 24-hour days from ``first_ts``.

    ``new_users`` is the output of ``newcomers``. Returns ``user_id, first_ts, action, delay, n``. Each row represents
    ``n`` events that fall in the same windows, the earliest of them ``delay`` whole seconds after ``first_ts``.
    """
    ts, first_ts = F.col("ts"), F.col("first_ts")
    events = events.filter(
        is_between_dates(spec.start, spec.last_day + timedelta(days=max(window_days)))
    )
    boundaries = [
        add_days(truncate_to_hour("first_ts"), days) for days in (0, *window_days)
    ]
    full_hours = (
        _aggregate_hourly(events, F.min("ts"))
        .join(new_users, "user_id")
        .filter(~F.col("hour").isin(*boundaries))
    )
    boundary_events = _select_events_with_hour(events).join(
        new_users.withColumns({"hour": F.explode(F.array(*boundaries)), "n": F.lit(1)}),
        _USER_HOUR_KEY,
    )
    early_events = full_hours.unionByName(boundary_events).filter(
        (ts >= first_ts) & (ts < add_days(first_ts, max(window_days)))
    )
    return early_events.select(
        "user_id",
        "first_ts",
        "action",
        seconds_between(first_ts, ts).alias("delay"),
        "n",
    )


def count_early_actions(events: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Count events per new user and action within each period length of the user's first activity (start inclusive).

    Returns ``user_id, action, first_ts`` and one ``count_<days>`` per period length.
    """
    new_users = newcomers(events, spec)
    delay_limits = {
        f"count_{days}": days * SECONDS_PER_DAY for days in spec.period_lengths
    }
    counts = (
        get_early_events(events, new_users, spec, spec.period_lengths)
        .groupBy("user_id", "action")
        .agg(
            *[
                F.sum(F.when(F.col("delay") < limit, F.col("n"))).alias(name)
                for name, limit in delay_limits.items()
            ]
        )
    )
    dense_counts = cross_join_values(new_users, action=spec.actions).join(
        counts, ["user_id", "action"], "left"
    )
    return dense_counts.fillna(0, subset=list(delay_limits))


def _with_preceding_totals(
    event_counts: DataFrame,
    probes: DataFrame,
    key_cols: Sequence[str],
    actions: Sequence[str],
    n_partitions: int | None,
) -> DataFrame:
    """Add running totals to each probe ``(*key_cols, ts, probe)``, over strictly earlier rows with the same key.

    The arrays ``counts`` and ``last_times`` have one element per action.
    """
    # Split each key's rows into intervals that end at a probe, so the wide running totals need one row per probe,
    # not per event. Probes have a null position, so they sort before events with the same timestamp.
    indexed_counts = event_counts.select(
        *key_cols, "ts", action_index(actions).alias("position"), "n"
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("ts", "position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positions = range(len(actions))
    interval_totals = (
        _repartition_if_needed(
            indexed_counts.unionByName(probes, allowMissingColumns=True),
            key_cols,
            n_partitions,
        )
        .withColumn("stretch", F.count("probe").over(preceding_window))
        .groupBy(*key_cols, "stretch")
        .agg(
            F.max("ts").alias("ts"),
            F.max("probe").alias("probe"),
            *[F.expr(f"sum(IF(position = {k}, n, 0)) AS n_{k}") for k in positions],
            *[
                F.expr(f"max(ts) FILTER (WHERE position = {k}) AS last_{k}")
                for k in positions
            ],
        )
    )
    running_window_sql = f"OVER (PARTITION BY {', '.join(key_cols)} ORDER BY stretch ROWS UNBOUNDED PRECEDING)"
    return interval_totals.filter("probe IS NOT NULL").selectExpr(
        *probes.columns,
        f"array({', '.join(f'sum(n_{k}) {running_window_sql}' for k in positions)}) AS counts",
        f"array({', '.join(f'max(last_{k}) {running_window_sql}' for k in positions)}) AS last_times",
    )


def _with_point_in_time_totals(
    events: DataFrame,
    probes: DataFrame,
    actions: Sequence[str],
    n_partitions: int | None,
) -> DataFrame:
    """Add the user's event totals strictly before each probe, combining prior hours with the probe's own hour."""
    user_hours = _get_distinct_user_hours(probes, n_partitions)
    probes = probes.withColumn("hour", truncate_to_hour())
    hour_starts = user_hours.selectExpr("user_id", "hour AS ts", "0 AS probe")
    prior_totals = _with_preceding_totals(
        _aggregate_hourly(events, F.max("ts")),
        hour_starts,
        ["user_id"],
        actions,
        n_partitions,
    )
    prior_totals = prior_totals.selectExpr(
        "user_id",
        "ts AS hour",
        "counts AS earlier_counts",
        "last_times AS earlier_times",
    )
    joined = _with_preceding_totals(
        _aggregate_by_timestamp(events, user_hours, n_partitions),
        probes,
        _USER_HOUR_KEY,
        actions,
        n_partitions,
    ).join(prior_totals, _USER_HOUR_KEY)
    counts_sql = ", ".join(
        f"counts[{k}] + earlier_counts[{k}]" for k in range(len(actions))
    )
    last_times_sql = ", ".join(
        f"coalesce(last_times[{k}], earlier_times[{k}])" for k in range(len(actions))
    )
    return joined.selectExpr(
        *probes.columns,
        f"array({counts_sql}) AS counts",
        f"array({last_times_sql}) AS last_times",
    )


def compute_event_time_lookbacks(
    events: DataFrame, trigger_action: str, spec: ChurnSpec
) -> DataFrame:
    """Compute lookback features as of the exact timestamp of each ``trigger_action`` event in the date range.

    Returns ``user_id, ts, action``, one ``count_<lookback>`` per lookback, and ``last_ts``. Each window's count is the
    difference between the user's running totals at the trigger timestamp and at the window start.
    """
    history = filter_valid_events(events).filter(is_on_or_before(spec.last_day))
    trigger_events = history.filter(
        (F.col("action") == trigger_action)
        & is_between_dates(spec.start, spec.last_day)
    )
    anchors = materialize(trigger_events.select("user_id", "ts").distinct(), "anchors")
    offsets = sorted({0, *spec.lookbacks})
    ts = F.col("ts")
    offset_days = F.col("probe")
    probes = cross_join_values(anchors, probe=offsets).withColumn(
        "ts", add_days(ts, -offset_days)
    )
    n_partitions = _estimate_partition_count(history, probes)
    totals = _with_point_in_time_totals(
        history.filter(F.col("action").isin(*spec.actions)),
        probes,
        spec.actions,
        n_partitions,
    )

    anchor_window = Window.partitionBy("user_id", "ts").orderBy(offset_days)
    start_counts = {
        f"before_{days}": F.lead("counts", i).over(anchor_window)
        for i, days in enumerate(offsets)
        if days
    }
    by_anchor = _repartition_if_needed(
        totals.withColumn("ts", add_days(ts, offset_days)),
        ["user_id", "ts"],
        n_partitions,
    )
    anchor_totals = by_anchor.withColumns(start_counts).filter(offset_days == 0)
    count_exprs = [
        f"counts[position] - {0 if days == ALL_HISTORY else f'before_{days}[position]'} AS count_{days}"
        for days in spec.lookbacks
    ]
    exploded = anchor_totals.select("*", explode_actions(spec.actions))
    return exploded.selectExpr(
        "user_id", "ts", "action", *count_exprs, "last_times[position] AS last_ts"
    )

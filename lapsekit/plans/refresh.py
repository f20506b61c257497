"""Incremental refresh of stored tables.

A late-arriving event only affects its own user's labels and features. A refresh therefore reads the stored daily
summary for users with new events, recomputes their rows, and upserts the result. It never reads the action tables.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date, is_on_or_before
from lapsekit.operators.activity import (
    active_days,
    filter_activity_events,
    filter_valid_events,
    first_seen,
)
from lapsekit.operators.calendar import build_date_spine
from lapsekit.operators.features import (
    FAMILIES,
    get_count_columns,
    select_family_rows,
    feature_matrix,
    feature_name,
    build_labelled_features,
)
from lapsekit.operators.labels import LABEL_COLUMNS, LABEL_KEY, churn_labels
from lapsekit.operators.summary import as_summary, last_events
from lapsekit.plans.feature_build import for_each_family
from lapsekit.plans.label_build import append_activity
from lapsekit.plans.warehouse import Warehouse, run_steps_concurrently, step
from lapsekit.session import materialize, materialize_wide
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.stored import IncompleteOutputError
from lapsekit.spec import ChurnSpec

REFRESHED_FAMILIES = ("count", "variance")

# Join user-partitioned data on user and day without another shuffle. Each user has only one row per day.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


def with_change_columns(
    df: DataFrame, previous_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Add ``previous``, a struct of the non-key values from the matching row in ``previous_df``, and ``change``.

    ``change`` is ``inserted``, ``updated`` or ``unchanged``; the value comparison is null-safe.
    """
    values = F.struct(*[name for name in df.columns if name not in key_columns])
    previous = F.col("previous")
    change_type = (
        F.when(previous.isNull(), "inserted")
        .when(previous == values, "unchanged")
        .otherwise("updated")
    )
    return df.join(
        previous_df.select(*key_columns, values.alias("previous")), key_columns, "left"
    ).withColumn("change", change_type)


def _materialize_affected_users(new_events: DataFrame, last_day: date) -> DataFrame:
    """Return users with new events on or before ``last_day``, materialized so Spark has an accurate size estimate."""
    return materialize(
        new_events.filter(is_on_or_before(last_day)).select("user_id").distinct(),
        "changed-users",
    )


def _get_changed_rows(df: DataFrame, table: KeyedTable, users: DataFrame) -> DataFrame:
    return (
        with_change_columns(df, table.read(users), table.key)
        .filter("change != 'unchanged'")
        .drop("change")
    )


def upsert_first_seen(table: KeyedTable, new_events: DataFrame) -> None:
    """Insert new users from ``new_events``, and update first-seen timestamps where an earlier event has arrived."""
    incoming = materialize(first_seen(filter_valid_events(new_events)), "arrived-users")
    diff_df = with_change_columns(
        incoming, table.read(incoming.select("user_id")), table.key
    )
    table.upsert(
        diff_df.filter("previous IS NULL OR first_ts < previous.first_ts").drop(
            "previous", "change"
        )
    )


def refresh_labels(
    table: KeyedTable, summary: KeyedTable, new_events: DataFrame, spec: ChurnSpec
) -> None:
    """Recompute labels for the users in ``new_events`` from ``summary``, which must already include those events."""
    users = _materialize_affected_users(new_events, spec.last_day + spec.grace)
    labels = churn_labels(
        filter_activity_events(last_events(summary.read(users)), spec), spec
    )
    table.upsert(_get_changed_rows(labels, table, users).drop("previous"))


def _compute_features(summary: DataFrame, spec: ChurnSpec) -> DataFrame:
    return feature_matrix(summary.drop("plan"), spec, REFRESHED_FAMILIES).drop(
        "first_day", "churned"
    )


def store_features(table: KeyedTable, summary: DataFrame, spec: ChurnSpec) -> None:
    """Write the wide table of counts and variances that ``refresh_features`` maintains."""
    table.replace(_compute_features(summary, spec))


def refresh_features(
    table: KeyedTable, summary: KeyedTable, new_events: DataFrame, spec: ChurnSpec
) -> DataFrame:
    """Recompute features for the users in ``new_events`` from ``summary``, which must already include those events.

    Returns the features that are new or whose count changed:
    ``day, user_id, action, lookback, n_events, time_variance, previous_n_events``.
    """
    users = _materialize_affected_users(new_events, spec.last_day)
    diff_df = _get_changed_rows(
        _compute_features(summary.read(users), spec), table, users
    )
    previous_counts = F.struct(
        *[f"previous.{name}" for name in get_count_columns(spec)]
    )
    updates = materialize_wide(
        diff_df.withColumn("previous", previous_counts),
        "changed-features",
        _COPARTITIONED_JOIN_SETTINGS,
    )
    table.upsert(updates.drop("previous"))
    unpivoted = updates.select(*LABEL_KEY, F.inline(_cells_with_previous_count(spec)))
    return unpivoted.filter("NOT n_events <=> previous_n_events")


def _cells_with_previous_count(spec: ChurnSpec) -> Column:
    def build_struct_sql(action: str, lookback: int) -> str:
        count_col = feature_name(action, "count", lookback)
        variance_col = feature_name(action, "variance", lookback)
        fields = f"{count_col} AS n_events, {variance_col} AS time_variance, previous.{count_col} AS previous_n_events"
        return f"struct('{action}' AS action, {lookback} AS lookback, {fields})"

    return F.expr(
        f"array({', '.join(build_struct_sql(action, days) for action in spec.actions for days in spec.lookbacks)})"
    )


@dataclass(frozen=True)
class RefreshState:
    """Checkpoint of incremental refresh progress since the last full rebuild.

    Attributes:
        build: The build ID that the rebuild recorded in its tables' metadata.
        settings: A fingerprint of the rebuild's settings, excluding those that advance over time.
        end: The exclusive end date of the range with complete labels and features.
        planned_end: The target end date of the last refresh started. Later than ``end`` if it was interrupted.
        batch: The ID of the last delivery batch applied to all tables.
    """

    build: str
    settings: str
    end: str
    planned_end: str
    batch: int = 0

    @staticmethod
    def _settings(spec: ChurnSpec) -> str:
        return replace(spec, end=spec.start, observed_through=None).fingerprint()

    @classmethod
    def start(cls, warehouse: Warehouse, spec: ChurnSpec, build_id: str) -> None:
        cls(build_id, cls._settings(spec), str(spec.end), str(spec.end)).record(
            warehouse
        )

    @classmethod
    def checked(cls, warehouse: Warehouse, spec: ChurnSpec) -> RefreshState:
        """Load the checkpoint and validate that a refresh with ``spec`` can resume from it."""
        checkpoint = warehouse.ledger("progress").latest()
        tables = [warehouse.labels, *map(warehouse.features, FAMILIES)]
        if not checkpoint or any(
            table.note.get("build") != checkpoint["build"] for table in tables
        ):
            raise IncompleteOutputError(
                f"the labels and features in {warehouse.root} are not those of one complete rebuild"
            )
        if checkpoint["settings"] != cls._settings(spec):
            raise ValueError(
                "the settings differ from those of the rebuild; only the end of the range may change"
            )
        if str(spec.end) < checkpoint["planned_end"]:
            raise ValueError(
                f"the range already ends on {checkpoint['planned_end']}, and cannot move back"
            )
        return cls(**checkpoint)

    def record(self, warehouse: Warehouse, **changes: str | int) -> None:
        warehouse.ledger("progress").record(asdict(self) | changes)


def _refresh_auxiliary_tables(warehouse: Warehouse, activity: DataFrame) -> None:
    def refresh_first_seen() -> None:
        existing = warehouse.first_seen.read().withColumnRenamed("first_ts", "known_ts")
        updates = (
            first_seen(activity)
            .join(existing, "user_id", "left")
            .filter("known_ts IS NULL OR first_ts < known_ts")
        )
        warehouse.first_seen.upsert(updates.drop("known_ts"), ["user_id"])

    def refresh_active_days() -> None:
        incoming = active_days(activity)
        existing = warehouse.active_days.read_days_of(incoming).join(
            incoming, list(LABEL_KEY), "left_semi"
        )
        warehouse.active_days.upsert(
            incoming.unionByName(existing).distinct(), LABEL_KEY
        )

    refresh_activity = partial(append_activity, warehouse.activity, activity)
    run_steps_concurrently(
        warehouse.spark,
        {
            "activity": refresh_activity,
            "first_seen": refresh_first_seen,
            "active_days": refresh_active_days,
        },
    )


def _refresh_outputs(
    warehouse: Warehouse, new_events: DataFrame, previous_end: date, spec: ChurnSpec
) -> None:
    """Recompute each user's rows from the earliest day affected by new events or added by the extended date range.

    If the number of changed users exceeds the merge-on-read limit, the feature tables are rewritten from the summary.
    """
    summary = warehouse.history.summary
    affected_days = new_events.select(
        "user_id", F.date_sub(to_calendar_date(), spec.grace.days).alias("day")
    )
    new_days = summary.read(
        build_date_spine(warehouse.spark, previous_end, spec.end)
    ).select("user_id", "day")
    earliest_days = (
        affected_days.union(new_days)
        .filter(F.col("day") < spec.end)
        .groupBy("user_id")
        .agg(F.min("day").alias("since"))
    )
    users = materialize(earliest_days, "changed-users")

    start_days = users.withColumnRenamed("since", "day")
    n_users = users.count()
    is_incremental = all(
        n_users <= warehouse.features(family).room_for_tails for family in FAMILIES
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(users, "user_id").filter("day >= since")

    def write_family(features: DataFrame, family: str) -> None:
        table = warehouse.features(family)
        family_df = select_family_rows(features, family, spec)
        if is_incremental:
            table.upsert(family_df, LABEL_KEY, start_days)
        else:
            table.supersede(family_df)

    recomputed = build_labelled_features(
        summary.read(users.select("user_id") if is_incremental else None), spec
    )
    with warehouse.staged(
        filter_affected(recomputed) if is_incremental else recomputed
    ) as features:
        warehouse.labels.upsert(
            (features if is_incremental else filter_affected(features)).select(
                *LABEL_COLUMNS
            ),
            LABEL_KEY,
        )
        for_each_family(warehouse, spec, partial(write_family, features))


def refresh_all(warehouse: Warehouse, spec: ChurnSpec) -> None:
    """Apply newly ingested deliveries to a rebuild's tables and extend them to ``spec.end``.

    The result matches a full rebuild over the action tables and all deliveries. Every step is idempotent and the
    checkpoint is committed last, so the next run completes an interrupted refresh. This is a no-op if nothing is new.
    """
    state = RefreshState.checked(warehouse, spec)
    history = warehouse.history
    latest_batch = history.inbox.last_batch
    end = str(spec.end)
    if state.end == end and (
        state.batch == latest_batch
        or history.inbox.arrivals(state.batch, latest_batch).isEmpty()
    ):
        return
    state.record(warehouse, planned_end=end)
    with step("the daily summary"):
        history.catch_up(spec)
    new_events = history.merged_after(state.batch)
    steps = {
        "labels": lambda: _refresh_outputs(
            warehouse, new_events, date.fromisoformat(state.end), spec
        ),
        "side tables": lambda: _refresh_auxiliary_tables(
            warehouse, filter_activity_events(new_events, spec)
        ),
    }
    run_steps_concurrently(warehouse.spark, steps)
    state.record(warehouse, planned_end=end, end=end, batch=latest_batch)


def update(warehouse: Warehouse, feed: DataFrame, spec: ChurnSpec) -> None:
    """Run the recurring job: ingest new deliveries from ``feed`` and incrementally refresh the tables."""
    RefreshState.checked(warehouse, spec)
    warehouse.history.ingest(feed, spec)
    refresh_all(warehouse, spec)


def add_action(
    table: KeyedTable, events: DataFrame, action: str, spec: ChurnSpec
) -> None:
    """Backfill the columns for ``action`` into a stored count matrix if they are missing.

    ``events`` only needs to contain that action: the stored labels and all other counts are preserved.
    """
    existing = table.read()
    if set(get_count_columns(spec, [action])) <= set(existing.columns):
        return
    counts = feature_matrix(
        as_summary(events), spec, ["count"], existing.select(*LABEL_KEY), [action]
    )
    missing_columns = [name for name in counts.columns if name not in existing.columns]
    table.replace(
        existing.join(counts.select(*LABEL_KEY, *missing_columns), list(LABEL_KEY))
    )

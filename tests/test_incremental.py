"""Incremental jobs must match a full rebuild, be idempotent and recover from interruptions."""

import pytest

from lapsekit.operators.activity import first_seen
from lapsekit.operators.features import count_matrix
from lapsekit.operators.labels import LABEL_KEY, churn_labels
from lapsekit.operators.summary import as_summary
from lapsekit.plans import refresh
from lapsekit.plans.daily_close import close_days
from lapsekit.plans.ingest import DeliveryStore, SummaryStore
from lapsekit.plans.warehouse import Warehouse
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sources.feed import accepted_rows
from tests.logs import (
    EDGE_CASE_DELIVERIES,
    SMALL_SPEC,
    data_file_mtimes,
    day,
    event_frame,
    feed_frame,
    parse_datetime,
    only_readable,
    collect_sorted_rows,
)

STORED_EVENTS = [
    (1, "eduse", "2014-03-02 10:00:00", "free"),
    (2, "eduse", "2014-03-02 10:00:00", None),
    (3, "eduse", "2014-03-05 10:00:00", "pro"),
]
LATE_EVENTS = [
    (1, "eduse", "2014-03-01 09:00:00", "free"),
    (2, "eduse", "2014-03-02 10:00:00", None),
    (2, "eduse", "2014-03-29 10:00:00", "pro"),
    (4, "eduse", "2014-03-03 10:00:00", "pro"),
]


@pytest.fixture
def stored(spark):
    return event_frame(spark, STORED_EVENTS)


@pytest.fixture
def late(spark):
    return event_frame(spark, LATE_EVENTS)


@pytest.fixture
def summary(spark, tmp_path_factory, stored, late):
    store = SummaryStore(spark, str(tmp_path_factory.mktemp("history")))
    store.seed(stored, SMALL_SPEC)
    deliveries = [
        (n, "2014-08-01", action, user, *rest)
        for n, (user, action, *rest) in enumerate(LATE_EVENTS)
    ]
    store.merge(feed_frame(spark, deliveries), SMALL_SPEC)
    return store.summary


def test_ingest_deduplicates_overlapping_feeds(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    for deliveries in EDGE_CASE_DELIVERIES[:8], [], EDGE_CASE_DELIVERIES:
        store.ingest(feed_frame(spark, deliveries), SMALL_SPEC)
    assert collect_sorted_rows(store.outcomes(), "delivery_id") == [
        (delivery_id,) for delivery_id in range(1, 12)
    ]
    assert collect_sorted_rows(
        store.quarantine.read().filter("delivery_id = 7"), "time"
    ) == [("2014-08-05 10:00:00\n",)]


def test_upsert_first_seen_matches_full_rebuild(spark, tmp_path, stored, late):
    table = KeyedTable(spark, str(tmp_path), ["user_id"])
    table.replace(first_seen(stored))
    for _ in range(2):
        refresh.upsert_first_seen(table, late)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            first_seen(stored.union(late))
        )


def test_refresh_labels_matches_full_rebuild(spark, tmp_path, stored, late, summary):
    table = KeyedTable(spark, str(tmp_path), LABEL_KEY)
    table.replace(churn_labels(stored, SMALL_SPEC))
    refresh.refresh_labels(table, summary, late.filter("user_id = 2"), SMALL_SPEC)
    assert collect_sorted_rows(table.read(), "user_id", "churned") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    for _ in range(2):
        refresh.refresh_labels(table, summary, late, SMALL_SPEC)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        churn_labels(stored.union(late), SMALL_SPEC)
    )


def test_refresh_features_matches_full_rebuild(spark, tmp_path, stored, late, summary):
    table, rebuilt = (
        KeyedTable(spark, f"{tmp_path}/{name}", LABEL_KEY)
        for name in ("refreshed", "rebuilt")
    )
    refresh.store_features(table, as_summary(stored), SMALL_SPEC)
    refresh.store_features(rebuilt, as_summary(stored.union(late)), SMALL_SPEC)

    changes = refresh.refresh_features(table, summary, late, SMALL_SPEC)
    updates = changes.filter("previous_n_events IS NOT NULL")
    assert collect_sorted_rows(updates) == [
        (day("2014-03-02"), 1, "eduse", days, 1, 0, 0) for days in SMALL_SPEC.lookbacks
    ]
    assert changes.count() == 2 + 2 * 6
    assert refresh.refresh_features(table, summary, late, SMALL_SPEC).isEmpty()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(rebuilt.read())


def test_add_action_matches_full_rebuild_and_is_idempotent(spark, tmp_path, stored):
    seo_events = event_frame(
        spark,
        [
            (3, "seo", "2014-03-02 12:00:00"),
            (3, "seo", "2014-03-04"),
            (8, "seo", "2014-03-01"),
        ],
    )
    table = KeyedTable(spark, str(tmp_path), LABEL_KEY)
    table.replace(count_matrix(as_summary(stored), SMALL_SPEC, ["eduse", "ed20"]))
    refresh.add_action(table, seo_events, "seo", SMALL_SPEC)
    mtimes_before = data_file_mtimes(tmp_path)
    refresh.add_action(table, seo_events, "seo", SMALL_SPEC)

    rebuilt = count_matrix(as_summary(stored.union(seo_events)), SMALL_SPEC)
    assert (table.read().columns, collect_sorted_rows(table.read())) == (
        rebuilt.columns,
        collect_sorted_rows(rebuilt),
    )
    assert data_file_mtimes(tmp_path) == mtimes_before


def test_summary_counts_deliveries_exactly_once_across_batches_and_interruptions(
    spark, tmp_path, stored, monkeypatch
):
    def make_batch(*hours):
        deliveries = [
            (h, f"2014-08-01 {h}:00:00", "eduse", 1, f"2014-03-02 {h}:00:00", None)
            for h in hours
        ]
        return feed_frame(spark, deliveries)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    store = SummaryStore(spark, str(tmp_path))
    store.seed(stored, SMALL_SPEC)
    store.merge(make_batch(11, 11, 12), SMALL_SPEC)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "upsert", raise_interrupt)
        store.merge(make_batch(13, 14), SMALL_SPEC)
    store.merge(make_batch(12, 15), SMALL_SPEC)
    store.merge(make_batch(11, 13, 14), SMALL_SPEC)
    assert collect_sorted_rows(
        store.summary.read().filter("user_id = 1"), "n_events", "first_ts", "last_ts"
    ) == [
        (
            6,
            parse_datetime("2014-03-02 10:00:00"),
            parse_datetime("2014-03-02 15:00:00"),
        )
    ]


def test_merge_prunes_partitions_by_user_bucket_month_and_received_date(
    spark, tmp_path
):
    store = SummaryStore(spark, str(tmp_path))
    store.seed(
        event_frame(
            spark,
            [(n, "eduse", f"2014-0{month}-02") for n in range(9) for month in (2, 3)],
        ),
        SMALL_SPEC,
    )
    store.merge(
        feed_frame(spark, [(1, "2014-08-01", "eduse", 1, "2014-02-02 10:00:00", None)]),
        SMALL_SPEC,
    )
    (bucket,) = spark.sql(f"SELECT pmod(xxhash64('1'), {store.user_buckets})").first()
    with only_readable(tmp_path, f"user_bucket={bucket}/in_month=2014-03"):
        store.merge(
            feed_frame(
                spark, [(2, "2014-08-02", "eduse", 1, "2014-03-02 10:00:00", "pro")]
            ),
            SMALL_SPEC,
        )
    assert collect_sorted_rows(
        store.summary.read().filter("user_id = 1"), "n_events", "plan"
    ) == [(2, None), (2, "pro")]


def test_close_days_excludes_late_arrivals_in_daily_runs_and_backfills(
    spark, tmp_path, stored
):
    deliveries = [
        (
            1,
            "2014-03-29 23:59:59",
            "eduse",
            1,
            "2014-03-29 10:00:00",
            None,
        ),  # Arrives just before the cutoff for 03-02
        (
            2,
            "2014-03-30 00:00:00",
            "eduse",
            2,
            "2014-03-03 10:00:00",
            None,
        ),  # Late for 03-02, on time for 03-03
        (
            3,
            "2014-03-30 00:00:00",
            "eduse",
            7,
            "2014-03-02 10:00:00",
            None,
        ),  # Arrives after its event date is closed
    ]
    activity = stored.unionByName(
        accepted_rows(feed_frame(spark, deliveries), ["eduse"]),
        allowMissingColumns=True,
    )
    daily, backfilled = (
        Warehouse(spark, f"{tmp_path}/{name}").closed_labels
        for name in ("daily", "caught-up")
    )
    first_run = day("2014-03-28")
    last_run = day("2014-03-30")

    closed_days = [
        close_days(daily, activity, first_run, day(f"2014-03-{n}"), SMALL_SPEC)
        for n in (28, 29, 29, 30)
    ]
    assert closed_days == [
        [day("2014-03-01")],
        [day("2014-03-02")],
        [],
        [day("2014-03-03")],
    ]
    assert collect_sorted_rows(daily.read()) == [
        (day("2014-03-02"), 1, 0, day("2014-03-29")),
        (day("2014-03-02"), 2, 1, day("2014-03-29")),
        (day("2014-03-03"), 2, 1, day("2014-03-30")),
    ]
    close_days(backfilled, activity, first_run, last_run, SMALL_SPEC)
    assert collect_sorted_rows(backfilled.read()) == collect_sorted_rows(daily.read())

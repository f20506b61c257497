"""Tests for activity, labels and features against hand-computed results for a small event log."""

from dataclasses import replace
from datetime import datetime

import pytest

from lapsekit import WEB_PRODUCT
from lapsekit.operators.activity import (
    active_days,
    filter_activity_events,
    get_cohort_history,
    deduplicate_activity,
    first_seen,
)
from lapsekit.operators.calendar import build_rollup_periods
from lapsekit.operators.features import compute_action_recency, compute_window_features
from lapsekit.operators.labels import (
    churn_labels,
    build_churn_labels_for_day,
    with_label_complete,
)
from lapsekit.operators.summary import as_summary
from tests.logs import day, event_frame, parse_datetime, collect_sorted_rows

EVENTS = [
    (
        1,
        "eduse",
        "2013-12-30 09:00:00",
        "free",
    ),  # before the date range: sets the first-seen date but gets no label
    (1, "eduse", "2014-01-01 10:00:00", "free"),
    (
        1,
        "vprice",
        "2014-01-01 10:00:00",
        "free",
    ),  # duplicate activity from a second table
    (1, "eduse", "2014-01-28 23:59:59", "pro"),  # returns after 27 days
    (1, "landan", "2014-02-25 00:00:00", "pro"),  # returns after 28 days
    (1, "ed20", "2013-12-30 23:59:59"),  # 29 days before 01-28
    (1, "ed20", "2013-12-31 00:00:00"),  # 28 days before 01-28, duplicated
    (1, "ed20", "2013-12-31 00:00:00"),
    (2, "eduse", "2014-02-01 08:00:00", "pro"),
    (2, "eduse", "2014-02-01 20:00:00", "free"),  # latest plan of the day
    (2, "eduse", "2014-02-02 12:00:00", "free"),
    (
        2,
        "eduse",
        "2014-02-02 18:00:00",
        "free",
    ),  # same-day activity does not count as a return
    (
        2,
        "ed20",
        "2014-01-31 23:59:59",
    ),  # two events two seconds apart, across a month boundary
    (2, "ed20", "2014-02-01 00:00:01"),
    (
        2,
        "ed20",
        "2014-02-05 12:00:00",
    ),  # not an activity action, so does not count as a return
    (3, "eduse", "2014-07-19 12:00:00", None),
    (
        3,
        "eduse",
        "2014-07-20 12:00:00",
        "free",
    ),  # after the date range: counts as a return but gets no label
    (3, "ed20", "2014-07-12 06:00:00"),  # exactly 7 days before 07-19
    (4, "ed20", "2014-03-01 12:00:00"),  # never active
    (None, "eduse", "2014-03-01 12:00:00", "free"),
    (5, "vprice", None, "free"),
]

EXPECTED_LABELS = [
    (day("2014-01-01"), 1, day("2013-12-30"), 0, "free"),
    (day("2014-01-28"), 1, day("2013-12-30"), 1, "pro"),
    (day("2014-02-01"), 2, day("2014-02-01"), 0, "free"),
    (day("2014-02-02"), 2, day("2014-02-01"), 1, "free"),
    (day("2014-02-25"), 1, day("2013-12-30"), 1, "pro"),
    (day("2014-07-19"), 3, day("2014-07-19"), 0, None),
]

# Expected ed20 event counts per label date, for lookbacks 0, 1, 2, 7 and 28.
EXPECTED_COUNTS = {
    "2014-01-01": [3, 2, 3, 3, 3],
    "2014-01-28": [3, 0, 0, 0, 2],
    "2014-02-01": [1, 1, 1, 1, 1],
    "2014-02-02": [2, 1, 2, 2, 2],
    "2014-02-25": [3, 0, 0, 0, 0],
    "2014-07-19": [1, 0, 0, 1, 1],
}


@pytest.fixture(scope="module")
def events(spark):
    return event_frame(spark, EVENTS)


@pytest.fixture(scope="module")
def activity(events):
    return filter_activity_events(events, WEB_PRODUCT)


def ed20_features(events, compat):
    features_df = compute_window_features(
        as_summary(events), replace(WEB_PRODUCT, compat=compat), actions=["ed20"]
    )
    return {(str(row.day), row.lookback): row for row in features_df.collect()}


def test_derived_activity_tables_keep_nulls_and_drop_duplicates(activity):
    assert deduplicate_activity(activity).count() == 12
    assert active_days(activity).count() == 11
    assert dict(collect_sorted_rows(first_seen(activity))) == {
        None: parse_datetime("2014-03-01 12:00:00"),
        1: parse_datetime("2013-12-30 09:00:00"),
        2: parse_datetime("2014-02-01 08:00:00"),
        3: parse_datetime("2014-07-19 12:00:00"),
        5: None,
    }


def test_multiple_plans_on_cohort_day_do_not_duplicate_history(activity):
    assert collect_sorted_rows(
        get_cohort_history(active_days(activity), day("2014-02-01"))
    ) == [
        (day("2014-02-01"), 2, "free"),
        (day("2014-02-01"), 2, "pro"),
        (day("2014-02-02"), 2, "free"),
    ]


def test_labels(activity):
    spec = replace(WEB_PRODUCT, observed_through=day("2014-07-20"))
    complete_flags = [True, True, True, True, True, False]
    expected = [
        (*label, flag)
        for label, flag in zip(EXPECTED_LABELS, complete_flags, strict=True)
    ]
    assert (
        collect_sorted_rows(with_label_complete(churn_labels(activity, spec), spec))
        == expected
    )


@pytest.mark.parametrize(
    "text", ["2014-01-01", "2014-01-28", "2014-02-02", "2014-03-01", "2014-07-19"]
)
def test_single_day_labels_match_full_range_labels(activity, text):
    expected = [label for label in EXPECTED_LABELS if label[0] == day(text)]
    assert (
        collect_sorted_rows(
            build_churn_labels_for_day(activity, day(text), WEB_PRODUCT)
        )
        == expected
    )


def test_window_features_without_compat_mode(events):
    features = ed20_features(events, compat=False)
    assert {
        date_str: [
            features[date_str, lookback].n_events for lookback in WEB_PRODUCT.lookbacks
        ]
        for date_str in EXPECTED_COUNTS
    } == EXPECTED_COUNTS
    moments = {key: (row.time_mean, row.time_variance) for key, row in features.items()}
    assert moments["2014-01-28", 0] == (4165343999 / 3, 2 / 9)
    assert moments["2014-01-28", 7] == (0, 0)
    assert moments["2014-01-28", 28] == (1388448000, 0)
    assert moments["2014-02-02", 1] == (1391212801, 0)
    assert moments["2014-02-02", 2] == (1391212800, 1)


def test_window_features_with_compat_mode(events):
    features = ed20_features(events, compat=True)
    for date_str, counts in EXPECTED_COUNTS.items():
        assert [
            features[date_str, lookback].n_events for lookback in WEB_PRODUCT.lookbacks
        ] == [max(n, 1) for n in counts]
    moments = {key: (row.time_mean, row.time_variance) for key, row in features.items()}
    assert moments["2014-01-28", 0] == (60393692235959 / 3, 1167517299362 / 9)
    assert moments["2014-01-28", 7] == (0, 0)
    assert moments["2014-01-28", 28] == (20131231000000, 0)
    assert moments["2014-02-02", 2] == (20140166117980, 1216755389044441)


def test_recency_falls_back_to_first_seen_date_when_action_never_occurred(events):
    recency_df = compute_action_recency(
        as_summary(events), WEB_PRODUCT, actions=["ed20", "ed50"]
    )
    rows = [
        row[2:]
        for row in collect_sorted_rows(
            recency_df, "action", "day", "last_ts", "has_done", "days_since"
        )
    ]
    assert rows[:6] == [
        (parse_datetime("2013-12-31 00:00:00"), 1, 1),
        (parse_datetime("2013-12-31 00:00:00"), 1, 28),
        (parse_datetime("2014-01-31 23:59:59"), 1, 1),
        (parse_datetime("2014-02-01 00:00:01"), 1, 1),
        (parse_datetime("2013-12-31 00:00:00"), 1, 56),
        (parse_datetime("2014-07-12 06:00:00"), 1, 7),
    ]
    assert rows[6:] == [(None, 0, days) for days in (2, 29, 0, 1, 57, 0)]


def test_calendar(spark):
    periods = {
        (row.period_id, row.time_id): row[2:]
        for row in build_rollup_periods(spark, WEB_PRODUCT).collect()
    }
    range_start = datetime(2014, 1, 1)
    assert len(periods) == 1600
    assert periods[1028, range_start] == (range_start, datetime(2014, 1, 29))
    assert periods[2028, range_start] == (datetime(2013, 12, 4), range_start)
    assert build_rollup_periods(
        spark, replace(WEB_PRODUCT, end=WEB_PRODUCT.start)
    ).isEmpty()

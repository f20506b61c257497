"""Property-based tests against brute-force implementations, plus variance precision tests for very large windows."""

from datetime import datetime, timedelta
from fractions import Fraction
from statistics import mean, pvariance

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsekit import ChurnSpec
from lapsekit.functions.moments import get_time_scale
from lapsekit.operators.activity import filter_activity_events
from lapsekit.operators.event_time import compute_event_time_lookbacks
from lapsekit.operators.features import compute_window_features
from lapsekit.operators.labels import churn_labels
from lapsekit.operators.summary import as_summary, daily_summary
from tests.logs import day, event_frame, parse_datetime, collect_sorted_rows

NEW_YEAR = datetime(2014, 1, 1)

timestamps = st.builds(
    lambda days, seconds: NEW_YEAR + timedelta(days=days, seconds=seconds),
    st.integers(-6, 8),
    st.sampled_from([0, 0.5, 1, 59, 3600, 86399]),
)
logs = st.lists(
    st.tuples(
        st.sampled_from(["ann", "Ann", "ann", None]),
        st.sampled_from(["visit", "visit", "share"]),
        st.one_of(timestamps, timestamps, timestamps, st.none()),
        st.sampled_from([None, "", "free", "pro"]),
    ),
    min_size=25,
    max_size=60,
)
specs = st.builds(
    ChurnSpec,
    actions=st.just(("visit", "share")),
    activity_actions=st.sampled_from([("visit",), ("visit", "share")]),
    start=st.just(day("2013-12-29")),
    end=st.just(day("2014-01-06")),
    horizon_days=st.integers(1, 5),
    lookbacks=st.lists(st.integers(0, 5), min_size=1, max_size=3, unique=True).map(
        tuple
    ),
    compat=st.booleans(),
)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def filter_valid_events(event_log):
    return [
        event for event in event_log if event[0] is not None and event[2] is not None
    ]


def timestamp_to_number(ts, compat):
    return (
        int(f"{ts:%Y%m%d%H%M%S}")
        if compat
        else (ts - datetime(1970, 1, 1)) // timedelta(seconds=1)
    )


def brute_force_labels(event_log, spec):
    activity = [
        (user, ts, plan)
        for user, action, ts, plan in filter_valid_events(event_log)
        if action in spec.activity_actions
    ]
    for label_date, user in sorted(
        {
            (ts.date(), user)
            for user, ts, _ in activity
            if spec.start <= ts.date() < spec.end
        }
    ):
        user_events = [
            (ts, plan is not None, plan)
            for event_user, ts, plan in activity
            if event_user == user
        ]
        returned = any(
            0 < (ts.date() - label_date).days < spec.horizon_days
            for ts, *_ in user_events
        )
        last_event_of_day = max(
            row for row in user_events if row[0].date() == label_date
        )
        yield label_date, user, min(user_events)[0].date(), int(
            not returned
        ), last_event_of_day[2]


def brute_force_features(event_log, spec):
    for label_date, user, _, churned, _ in brute_force_labels(event_log, spec):
        for action in sorted(spec.actions):
            action_times = [
                ts
                for event_user, event_action, ts, _ in filter_valid_events(event_log)
                if (event_user, event_action) == (user, action)
            ]
            for lookback in sorted(spec.lookbacks):
                window_times = [
                    ts
                    for ts in action_times
                    if 1 <= (label_date - ts.date()).days <= (lookback or 10**6)
                ]
                numeric_times = [
                    Fraction(timestamp_to_number(ts, spec.compat))
                    for ts in window_times
                ] or [0]
                count = max(len(window_times), int(spec.compat))
                variance = pytest.approx(
                    float(pvariance(numeric_times)), rel=1e-14, abs=0
                )
                last_ts = max(window_times, default=None)
                yield label_date, user, action, lookback, count, last_ts, float(
                    mean(numeric_times)
                ), variance, churned


@few_examples
@given(logs, specs)
def test_labels_and_features_match_brute_force(spark, event_log, spec):
    events = event_frame(spark, event_log, id_type="string")
    labels = churn_labels(filter_activity_events(events, spec), spec)
    assert collect_sorted_rows(labels) == list(brute_force_labels(event_log, spec))
    expected = list(brute_force_features(event_log, spec))
    assert (
        collect_sorted_rows(compute_window_features(as_summary(events), spec))
        == expected
    )
    assert (
        collect_sorted_rows(
            compute_window_features(
                daily_summary(events, [get_time_scale(spec.compat)]),
                spec,
                labels=labels,
            )
        )
        == expected
    )


@few_examples
@given(logs, specs)
def test_event_time_lookbacks_match_brute_force(spark, event_log, spec):
    expected = []
    triggers = {
        (user, ts)
        for user, action, ts, _ in filter_valid_events(event_log)
        if action == "visit"
    }
    for user, trigger_ts in sorted(
        trigger for trigger in triggers if spec.start <= trigger[1].date() < spec.end
    ):
        for action in sorted(spec.actions):
            prior_times = [
                ts
                for event_user, event_action, ts, _ in filter_valid_events(event_log)
                if (event_user, event_action) == (user, action) and ts < trigger_ts
            ]
            counts = [
                sum(
                    not days or trigger_ts - ts <= timedelta(days) for ts in prior_times
                )
                for days in spec.lookbacks
            ]
            expected.append(
                (user, trigger_ts, action, *counts, max(prior_times, default=None))
            )
    assert (
        collect_sorted_rows(
            compute_event_time_lookbacks(
                event_frame(spark, event_log, id_type="string"), "visit", spec
            )
        )
        == expected
    )


@pytest.mark.parametrize("compat", [False, True])
def test_variance_stays_exact_for_trillions_of_events(spark, compat):
    n_copies = 3 * 10**12
    spec = ChurnSpec(
        ("visit",),
        ("visit",),
        day("2014-01-02"),
        day("2014-01-03"),
        lookbacks=(1, 2),
        compat=compat,
    )
    times = [
        parse_datetime("2013-12-31 23:59:59"),
        parse_datetime("2014-01-01 00:00:00"),
        parse_datetime("2014-01-02 12:00:00"),
    ]
    summary = daily_summary(
        event_frame(spark, [(1, "visit", ts) for ts in times]), [get_time_scale(compat)]
    )
    sum_columns = [
        name
        for name, dtype in summary.dtypes
        if dtype == "bigint" and name != "user_id"
    ]
    scaled_summary = summary.withColumns(
        {name: F.col(name) * n_copies for name in sum_columns}
    )

    earlier_ts, later_ts = (timestamp_to_number(ts, compat) for ts in times[:2])
    one_day_stats, two_day_stats = collect_sorted_rows(
        compute_window_features(scaled_summary, spec),
        "n_events",
        "time_mean",
        "time_variance",
    )
    assert one_day_stats == (n_copies, pytest.approx(later_ts, rel=1e-15), 0)
    assert two_day_stats == pytest.approx(
        (2 * n_copies, (earlier_ts + later_ts) / 2, (later_ts - earlier_ts) ** 2 / 4),
        rel=1e-15,
    )

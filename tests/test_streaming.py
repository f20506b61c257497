"""Tests for streaming jobs with multiple input files, out-of-order data, restarts and crash recovery."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsekit import WEB_PRODUCT
from lapsekit.definitions import load_sql_definition
from lapsekit.models.inputs import build_count_inputs
from lapsekit.models.logistic import fit_churn, score
from lapsekit.operators.features import count_matrix
from lapsekit.operators.summary import as_summary
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sources.feed import FEED_TABLE, read_feed, valid_deliveries
from lapsekit.sources.streams import stream_events, stream_feed
from lapsekit.streaming.activity import ActivityLog, DailyActiveUsers, FeatureState
from lapsekit.streaming.alerts import ChurnAlerts, Winbacks
from lapsekit.streaming.deliveries import (
    FeedRouting,
    HourlyActionCounts,
    LookbackCounts,
)
from lapsekit.streaming.job import STATE_SETTINGS
from lapsekit.streaming.scoring import LiveScores
from tests.comparison import assert_same_rows
from tests.logs import (
    SMALL_SPEC,
    add_deliveries,
    add_events,
    day,
    event_frame,
    parse_datetime,
    collect_sorted_rows,
)

SPEC = SMALL_SPEC.between(WEB_PRODUCT.start, WEB_PRODUCT.last_day)

DUPLICATED_EVENTS = [
    (1, "eduse", "2014-03-10 10:00:02", "pro"),
    (None, "eduse", None, None),
]
EVENT_FILES = [
    [*DUPLICATED_EVENTS, (2, "eduse", "2037-01-01", "pro")],
    [*DUPLICATED_EVENTS, (1, "eduse", "2014-03-09 10:00:02", None)],
]
FIRST_DELIVERY = (1, "2014-08-05 10:30:00", "eduse", 1, "2014-08-05 10:15:00", "pro")
INVALID_DELIVERY = (2, "2014-08-05 11:00:00", "EDUse", 1, "2014-08-05 10:15:00", "pro")
FEED_FILES = [
    [
        FIRST_DELIVERY,
        INVALID_DELIVERY,
        (3, "2014-08-20 10:00:00", "seo", 2, "2037-01-01 00:00:00", None),
    ],
    [
        FIRST_DELIVERY,
        INVALID_DELIVERY,
        (4, *FIRST_DELIVERY[1:]),
        (5, "2014-08-01 09:00:00", "eduse", 1, "2014-07-30 08:59:59", None),
    ],
]


def run_with_crash(job, add_file, files, create_stream):
    """Process the first file, crash after storing the second but before Spark commits it, and resume."""
    add_file(files[0])
    job.catch_up(create_stream())
    add_file(files[1])
    original_store = job.store

    def store_and_crash(df, batch):
        original_store(df, batch)
        raise OSError("connection lost")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="connection lost"):
        job.catch_up(create_stream())
    job.store = original_store
    job.catch_up(create_stream())
    add_file([])
    return job.catch_up(create_stream())


@pytest.fixture
def sources(tmp_path):
    return tmp_path / "sources"


@pytest.fixture
def job(spark, tmp_path):
    return lambda job_class, *args: job_class(spark, f"{tmp_path}/target", SPEC, *args)


@pytest.fixture
def on_events(spark, sources):
    return lambda job: run_with_crash(
        job,
        lambda rows: add_events(sources, rows, SPEC),
        EVENT_FILES,
        lambda: stream_events(spark, str(sources), SPEC),
    )


@pytest.fixture
def on_feed(spark, sources):
    return lambda job: run_with_crash(
        job,
        lambda rows: add_deliveries(sources, rows),
        FEED_FILES,
        lambda: stream_feed(spark, str(sources)),
    )


def test_activity_log_deduplicates_events(job, on_events):
    assert collect_sorted_rows(on_events(job(ActivityLog))) == [
        (None, None, None),
        (1, parse_datetime("2014-03-09 10:00:02"), None),
        (1, parse_datetime("2014-03-10 10:00:02"), "pro"),
        (2, parse_datetime("2037-01-01"), "pro"),
    ]


def test_late_event_reassigns_new_user_to_earlier_day(spark, job, on_events):
    expected = [
        (day("2014-03-09"), 1, 1),
        (day("2014-03-10"), 1, 0),
        (day("2037-01-01"), 1, 1),
    ]
    assert collect_sorted_rows(on_events(job(DailyActiveUsers))) == expected
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_daily_active_users_recovers_from_crash_between_table_writes(
    spark, sources, job, monkeypatch
):
    for rows in EVENT_FILES:
        add_events(sources, rows, SPEC)
    stream_df = stream_events(spark, str(sources), SPEC, files_per_batch=1)
    original_upsert = KeyedTable.upsert

    def crash_before_first_seen_upsert(table, df, batch):
        if batch == 1 and table.key == ["user_id"]:
            raise OSError("connection lost")
        original_upsert(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash_before_first_seen_upsert)
        job(DailyActiveUsers).catch_up(stream_df)
    expected = [
        (day("2014-03-09"), 1, 1),
        (day("2014-03-10"), 1, 0),
        (day("2037-01-01"), 1, 1),
    ]
    assert collect_sorted_rows(job(DailyActiveUsers).catch_up(stream_df)) == expected


def test_feature_state_counts_duplicates_and_keeps_latest_timestamp(job, on_events):
    assert collect_sorted_rows(on_events(job(FeatureState))) == [
        (
            1,
            "eduse",
            3,
            parse_datetime("2014-03-10 10:00:02"),
            1394445602 - 86400 / 3,
            86400**2 * 2 / 9,
        ),
        (2, "eduse", 1, parse_datetime("2037-01-01"), 2114380800, 0),
    ]


def test_churn_alerts_are_emitted_incrementally_and_retracted_on_late_activity(
    spark, sources, job
):
    def ingest_and_get_alerts(*events):
        add_events(sources, [(user_id, "eduse", ts) for user_id, ts in events], SPEC)
        job(ChurnAlerts).start(
            stream_events(spark, str(sources), SPEC), availableNow=True
        ).awaitTermination()
        return [
            (user_id, str(last_active_day))
            for user_id, last_active_day in collect_sorted_rows(
                job(ChurnAlerts).read(), "user_id", "last_active_day"
            )
        ]

    assert (
        ingest_and_get_alerts(
            (1, "2014-03-01"), (2, "2014-03-01"), (3, "2014-03-28"), (4, "2037-01-01")
        )
        == []
    )
    assert ingest_and_get_alerts((2, "2014-03-29")) == [
        (1, "2014-03-01"),
        (2, "2014-03-01"),
    ]
    assert ingest_and_get_alerts((2, "2014-03-28")) == [(1, "2014-03-01")]
    assert collect_sorted_rows(
        job(ChurnAlerts).catch_up(stream_events(spark, str(sources), SPEC))
    ) == [
        (1, day("2014-03-01"), day("2014-03-29")),
        (2, day("2014-03-29"), day("2014-04-26")),
        (3, day("2014-03-28"), day("2014-04-25")),
    ]


def test_each_delivery_is_routed_once(job, on_feed):
    assert collect_sorted_rows(on_feed(job(FeedRouting))) == [
        ("eduse", day("2014-08-01"), 1, 1),
        ("eduse", day("2014-08-05"), 2, 0),
        ("quarantine", day("2014-08-05"), 1, 0),
        ("seo", day("2014-08-20"), 1, 0),
    ]


def test_hourly_counts_include_on_time_deliveries_in_any_order(job, on_feed):
    hourly_job = job(HourlyActionCounts)
    assert collect_sorted_rows(on_feed(hourly_job)) == [
        ("eduse", parse_datetime("2014-08-05 10:00:00"), 2, 1)
    ]
    assert [
        hourly_job.final_hours(day(date_str)).count()
        for date_str in ("2014-08-07", "2014-08-08")
    ] == [0, 1]


def test_lookback_counts_cover_the_seven_following_days(job, on_feed):
    counts = collect_sorted_rows(
        on_feed(job(LookbackCounts)).filter("user_id = 1"), "day", "n_events", "last_ts"
    )
    assert [n for _, n, _ in counts] == [1] * 6 + [3] + [2] * 6
    assert counts[6] == (day("2014-08-06"), 3, parse_datetime("2014-08-05 10:15:00"))


def test_earlier_return_reclassifies_winback_as_false_churn(spark, job, on_feed):
    winback_job = job(Winbacks)
    winback_job.watch(event_frame(spark, [(1, "eduse", "2014-07-03 12:00:00")]))
    assert collect_sorted_rows(on_feed(winback_job)) == [
        (1, day("2014-07-03"), parse_datetime("2014-07-30 08:59:59"), 27, "false_churn")
    ]


def test_live_scores_match_batch_scores(spark, sources, job, on_feed):
    history_df = event_frame(
        spark,
        [
            (user_id, "eduse", f"2014-06-0{n}")
            for user_id in (1, 2, 3)
            for n in range(1, 2 * user_id)
        ],
    )
    model = fit_churn(
        count_matrix(as_summary(history_df), SPEC), build_count_inputs(SPEC)
    ).model
    scoring_job = job(LiveScores, model)
    scoring_job.history.seed(history_df, SPEC)
    scores_df = on_feed(scoring_job)

    deliveries_df = valid_deliveries(read_feed(spark, str(sources)), SPEC.actions)
    summary_df = as_summary(
        history_df.unionByName(deliveries_df, allowMissingColumns=True)
    )
    expected_df = score(
        model,
        count_matrix(summary_df, SPEC.between(day("2014-07-01"), day("2014-08-31"))),
    )
    assert collect_sorted_rows(scores_df, "first_ts") == [
        (parse_datetime("2014-07-30 08:59:59"),),
        (parse_datetime("2014-08-05 10:15:00"),),
    ]
    assert collect_sorted_rows(
        scores_df, "day", "user_id", "probability"
    ) == collect_sorted_rows(expected_df, "day", "user_id", "probability")


@pytest.fixture(scope="module")
def shuffled_dir(odd_dir, tmp_path_factory):
    """Write the activity tables and the feed in random row order, split into three files each."""
    output_dir = tmp_path_factory.mktemp("shuffled")
    rng = np.random.default_rng(0)
    for name in (*WEB_PRODUCT.activity_actions, FEED_TABLE):
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"{file_index}.parquet",
            )
    return str(output_dir)


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (DailyActiveUsers, "daily_active_users"),
        (ChurnAlerts, "standing_alerts"),
        (FeedRouting, "routed_deliveries"),
        (HourlyActionCounts, "hourly_action_counts"),
        (LookbackCounts, "seven_day_counts"),
    ],
)
def test_results_are_independent_of_batching_and_arrival_order(
    spark, tmp_path, shuffled_dir, odd_db, kind, definition
):
    if kind in (DailyActiveUsers, ChurnAlerts):
        stream_df = stream_events(
            spark,
            shuffled_dir,
            WEB_PRODUCT,
            WEB_PRODUCT.activity_actions,
            files_per_batch=1,
        )
    else:
        stream_df = stream_feed(spark, shuffled_dir, files_per_batch=1)
    result_df = kind(spark, str(tmp_path), WEB_PRODUCT).catch_up(stream_df)
    assert (tmp_path / "_checkpoint" / "commits" / "2").exists()
    assert not (tmp_path / "_checkpoint" / "state").exists()
    assert_same_rows(
        result_df.toArrow(),
        odd_db.sql(
            load_sql_definition("lapsekit.streaming", definition)
        ).to_arrow_table(),
    )

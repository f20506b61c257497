"""Test reruns, input validation and failure handling in the label and feature jobs."""

from dataclasses import replace

import pytest

from lapsekit import cli
from lapsekit.operators.features import compute_window_features
from lapsekit.operators.labels import churn_labels
from lapsekit.plans.ingest import DeliveryStore
from lapsekit.plans.warehouse import StepFailedError, Warehouse
from lapsekit.sources.action_tables import SourceError
from lapsekit.streaming.alerts import ChurnAlerts
from lapsekit.streaming.deliveries import LookbackCounts
from tests.logs import (
    SMALL_SPEC,
    add_deliveries,
    add_events,
    day,
    event_frame,
    collect_sorted_rows,
)

EVENTS = [
    (1, "eduse", "2014-03-01 10:00:00", "free"),
    (1, "eduse", "2014-03-04 10:00:00", "pro"),
    (1, "ed20", "2014-03-02 10:00:00"),
    (1, "ed20", "2014-03-02 10:00:02"),
    (2, "eduse", "2014-03-04 08:00:00", None),
    (2, "seo", "2014-02-01 08:00:00"),
    (None, "eduse", None, None),
]
SMALL_OPTIONS = "--actions eduse,ed20,seo --activity-actions eduse --start 2014-03-01 --end 2014-03-06 --lookbacks 0,2"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/target")


@pytest.fixture
def events(spark):
    return event_frame(spark, EVENTS)


def run(command, source_dir, warehouse, options=""):
    path_args = [
        "--target",
        warehouse.root,
        *(["--sources", source_dir] if source_dir else []),
    ]
    cli.main([*command.split(), *path_args, *SMALL_OPTIONS.split(), *options.split()])


def test_rebuild_accepts_string_ids_and_replaces_previous_output(
    tmp_path, warehouse, capsys
):
    run(
        "rebuild",
        add_events(tmp_path / "numbers", EVENTS, SMALL_SPEC),
        warehouse,
        "--lookbacks 7",
    )
    string_id_events = [
        (user_id and f"00{user_id}", *rest) for user_id, *rest in EVENTS
    ]
    capsys.readouterr()
    source_dir = add_events(
        tmp_path / "texts", string_id_events, SMALL_SPEC, text_ids=True
    )
    run("rebuild", source_dir, warehouse, "--mean-actions ed20 --compat")

    report = dict(line.split("\t", 1) for line in capsys.readouterr().out.splitlines())
    assert len(report) == 5 + 6 + 3 + 2 + 6
    assert (report["labels"], report["seo_count_2"], report["ed20_variance_2"]) == (
        "3\tNone\t2",
        "3\t3\t2",
        "3\t1\t2",
    )
    means = warehouse.features("mean").read_partition("ed20", 2)
    assert collect_sorted_rows(means, "user_id", "time_mean") == [
        ("001", 0),
        ("001", 20140302100001),
        ("002", 0),
    ]


@pytest.mark.parametrize(
    "options", ["--end 2014-02-01", "--horizon-days 0", "--lookbacks 1,-1"]
)
def test_rebuild_fails_before_writing_on_invalid_options(tmp_path, warehouse, options):
    with pytest.raises(SystemExit):
        run(
            "rebuild",
            add_events(tmp_path / "sources", EVENTS, SMALL_SPEC),
            warehouse,
            options,
        )
    assert not (tmp_path / "target").exists()


def test_rebuild_fails_before_writing_on_missing_column(tmp_path, warehouse):
    with pytest.raises(SourceError, match="seo has no column plan"):
        run(
            "rebuild",
            add_events(tmp_path / "sources", EVENTS, SMALL_SPEC),
            warehouse,
            "--activity-actions eduse,seo",
        )
    assert not (tmp_path / "target").exists()


def test_cli_runs_steps_individually(spark, tmp_path, warehouse):
    source_dir = add_events(tmp_path / "sources", EVENTS, SMALL_SPEC)
    with pytest.raises(StepFailedError, match="eduse_last, ed20_last, seo_last"):
        run("features last", source_dir, warehouse)
    for command in "index", "relabel", "merge-labels", "features last", "matrix":
        run(command, None if command == "merge-labels" else source_dir, warehouse)
    run("lookup 2014-03-04", None, warehouse)
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.root}/results/day_lookup/rows"), "churned"
    ) == [(1,), (1,)]
    assert warehouse.events.read(user_id=2).count() == 2
    assert collect_sorted_rows(
        warehouse.features("last").read_partition("seo"), "days_since"
    ) == [(0,), (3,), (31,)]
    assert collect_sorted_rows(warehouse.feature_matrix.read(), "seo_days_since") == [
        (0,),
        (3,),
        (31,),
    ]


def test_cli_ingests_deliveries_with_string_ids(spark, tmp_path, warehouse):
    string_id_events = [
        (user_id and f"00{user_id}", *rest) for user_id, *rest in EVENTS
    ]
    source_dir = add_events(
        tmp_path / "sources", string_id_events, SMALL_SPEC, text_ids=True
    )
    run("rebuild", source_dir, warehouse)
    delivery = (1, "2014-03-20 12:00:00", "eduse", "002", "2014-03-05 09:00:00", "pro")
    with pytest.raises(SourceError, match="bigint in action_feed but string"):
        run(
            "ingest",
            add_deliveries(tmp_path / "numbers", [(*delivery[:3], 2, *delivery[4:])]),
            warehouse,
        )
    run(
        "ingest",
        add_deliveries(tmp_path / "sources", [delivery], text_ids=True),
        warehouse,
    )
    run("refresh", None, warehouse)
    run(
        "close-days", source_dir, warehouse, "--first-run 2014-03-31 --today 2014-03-31"
    )
    run("stream lookback-counts", source_dir, warehouse, "--id-type string")

    counts = warehouse.features("count").read_partition("eduse", 2)
    assert collect_sorted_rows(warehouse.labels.read(user_id="002"), "churned") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(counts.filter("user_id = '002'"), "n_events") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        warehouse.closed_labels.read(), "user_id", "churned"
    ) == [("001", 1), ("002", 0)]
    assert DeliveryStore(spark, warehouse.root).accepted.read().count() == 1
    streamed_counts = LookbackCounts(
        spark, f"{warehouse.root}/stream-lookback-counts", SMALL_SPEC
    ).read()
    assert collect_sorted_rows(streamed_counts, "user_id") == [("002",)] * 7


def test_alert_stream_emits_alerts_for_last_observed_day(spark, tmp_path, warehouse):
    run(
        "stream alerts",
        add_events(tmp_path / "sources", EVENTS, SMALL_SPEC),
        warehouse,
        "--observed-through 2014-03-31",
    )
    assert collect_sorted_rows(
        ChurnAlerts(spark, f"{warehouse.root}/stream-alerts", SMALL_SPEC).read(),
        "user_id",
    ) == [(1,), (2,)]


def test_cli_writes_builtin_query_result(spark, tmp_path, odd_dir):
    cli.main(
        ["query", "growth_accounting", "--sources", odd_dir, "--target", str(tmp_path)]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/results/growth_accounting/rows").count() == 200
    )

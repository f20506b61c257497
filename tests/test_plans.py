"""Test the physical plan properties that determine whether queries scale."""

import re
from argparse import Namespace
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from lapsekit import WEB_PRODUCT
from lapsekit.models import importance
from lapsekit.models.inputs import ModelInput
from lapsekit.models.queries import _split_by_time
from lapsekit.operators import queries as operators
from lapsekit.operators.activity import filter_activity_events
from lapsekit.operators.event_time import compute_event_time_lookbacks
from lapsekit.operators.features import feature_matrix, compute_window_features
from lapsekit.operators.labels import LABEL_KEY, churn_labels
from lapsekit.operators.summary import as_summary
from lapsekit.plans.ingest import SummaryStore
from lapsekit.plans.refresh import refresh_labels
from lapsekit.plans.warehouse import Warehouse
from lapsekit.reports import queries as reports
from lapsekit.session import SMALL_TASK_SETTINGS, build_session, in_small_tasks
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import by_user
from lapsekit.sources.action_tables import read_events
from tests.logs import SMALL_SPEC, event_frame, only_readable, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("n_actions", [5, 11])
def test_feature_matrix_uses_one_scan_per_table_two_shuffles_and_no_joins(
    spark, odd_dir, plan_of, n_actions
):
    spec = replace(WEB_PRODUCT, actions=WEB_PRODUCT.actions[:n_actions])
    plan = plan_of(feature_matrix(as_summary(read_events(spark, odd_dir, spec)), spec))
    plan_nodes = re.findall(r"[+:]- (Exchange|HashAggregate|FileScan|\w*Join)", plan)
    assert plan_nodes == [
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        *["FileScan"] * n_actions,
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    plan = plan_of(operators.action_counts(spark, odd_dir), "formatted")
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<id:bigint,time:timestamp_ntz>"
    }
    assert plan.count("LessThan(time,2014-08-16T00:00)") == len(WEB_PRODUCT.actions)


@pytest.mark.parametrize(
    "query",
    [
        operators.churn_labels,
        operators.churn_labels_on_day,
        operators.scoring_snapshot,
        operators.features_as_known,
        operators.early_action_counts,
        operators.event_time_lookbacks,
        operators.activity_spells,
        operators.plan_history,
        reports.source_quality_report,
        reports.period_retention,
        reports.growth_accounting,
        reports.horizon_sensitivity,
        reports.survival_curve,
        reports.last_action_before_churn,
        reports.action_adoption,
        reports.churn_action_sets,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_cross_joins_python_udfs_and_raw_event_shuffles(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    plan_nodes = re.findall(
        r"[+:]- \w*?(Exchange|Aggregate|FileScan(?: parquet \[(?:id|time|plan)#)?)",
        plan,
    )
    assert "Exchange FileScan parquet" not in " ".join(plan_nodes)


def test_refresh_prunes_summary_buckets_without_broadcast_joins(
    spark, tmp_path, odd_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    events = read_events(session, odd_dir, SMALL_SPEC)
    store = SummaryStore(session, f"{tmp_path}/history", 4)
    table = KeyedTable(session, f"{tmp_path}/labels", LABEL_KEY, [by_user(4)])
    store.seed(events, SMALL_SPEC)
    table.replace(
        churn_labels(
            filter_activity_events(events, SMALL_SPEC).where("user_id != -7"),
            WEB_PRODUCT,
        )
    )
    (bucket,) = session.sql("SELECT pmod(xxhash64('-7'), 4)").first()
    with only_readable(tmp_path, f"user_bucket={bucket}"):
        refresh_labels(table, store.summary, events.where("user_id = -7"), WEB_PRODUCT)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        churn_labels(filter_activity_events(events, SMALL_SPEC), WEB_PRODUCT)
    )


def test_lookback_window_partitions_dense_subsecond_events_by_hour(spark, plan_of):
    times = [
        datetime(2014, 3, 2) + n * timedelta(seconds=7.000003) for n in range(40_000)
    ]
    trigger_times = [times[100], times[30_000], times[5_000] + timedelta(days=2)]
    events = event_frame(
        spark,
        [
            *[(1, "eduse", time) for time in times],
            *[(1, "seo", time) for time in trigger_times],
        ],
    )
    lookbacks = compute_event_time_lookbacks(events, "seo", SMALL_SPEC).where(
        "action = 'eduse'"
    )
    assert collect_sorted_rows(lookbacks, "ts", "count_2", "last_ts") == [
        (
            end,
            sum(end - timedelta(days=2) <= time < end for time in times),
            max(time for time in times if time < end),
        )
        for end in sorted(trigger_times)
    ]
    plan = plan_of(lookbacks)
    assert (
        re.search(r"Window .*\[user_id#\d+L, hour#\d+\], \[ts#", plan)
        and "LeftSemi" in plan
    )


@pytest.fixture
def crowd(spark, tmp_path, monkeypatch):
    """Return events for 5,000 users in a session with one shuffle partition, with AQE partition sizes scaled down."""
    monkeypatch.setitem(
        SMALL_TASK_SETTINGS, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
    )
    monkeypatch.setitem(
        SMALL_TASK_SETTINGS,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "32k",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    ts_expr = "TIMESTAMP_NTZ '2014-03-02 10:00:00' AS ts"
    return session.range(5_000, numPartitions=1).selectExpr(
        "id AS user_id", "'eduse' AS action", ts_expr, "'' AS plan"
    )


def test_label_write_scales_task_count_with_input_size(crowd, tmp_path):
    label_table = Warehouse(crowd.sparkSession, str(tmp_path), user_buckets=2).labels
    explode_users_expr = "explode(sequence(user_id * 4, user_id * 4 + 3)) AS user_id"
    activity = crowd.repartition(2).selectExpr(explode_users_expr, "ts", "plan")
    label_table.replace(
        churn_labels(activity, SMALL_SPEC).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert label_table.read().select("task").distinct().count() > 1
    assert label_table.read().count() == 20_000


def test_small_tasks_work_after_repeated_build_session(spark, tmp_path):
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    try:
        with in_small_tasks(
            build_session(settings={"spark.checkpoint.dir": str(tmp_path)}).range(3)
        ) as df:
            assert df.count() == 3
    finally:
        build_session(settings={"spark.checkpoint.dir": original_checkpoint_dir})


def test_staged_data_is_cleaned_up_on_failure(spark, tmp_path):
    with pytest.raises(OSError, match="disk full"), Warehouse(
        spark, str(tmp_path)
    ).staged(spark.range(3)) as df:
        assert df.count() == 3
        raise OSError("disk full")
    assert not list(tmp_path.iterdir())


def test_event_time_lookbacks_scale_partition_count_with_input_size(crowd, monkeypatch):
    monkeypatch.setattr("lapsekit.operators.event_time._EVENTS_PER_TASK", 1_000)
    lookbacks = compute_event_time_lookbacks(crowd, "eduse", SMALL_SPEC)
    assert lookbacks.rdd.getNumPartitions() == 5
    assert collect_sorted_rows(lookbacks.groupBy("count_0", "last_ts").count()) == [
        (0, None, 5_000 * 3)
    ]


def test_event_time_lookbacks_are_independent_of_partition_count(
    spark, odd_dir, monkeypatch
):
    expected = collect_sorted_rows(operators.event_time_lookbacks(spark, odd_dir))
    monkeypatch.setattr("lapsekit.operators.event_time._EVENTS_PER_TASK", 2_000)
    assert (
        collect_sorted_rows(operators.event_time_lookbacks(spark, odd_dir)) == expected
    )


@pytest.fixture
def thrifty(spark):
    """Return a session that favours target partition size over parallelism, to mimic behaviour on large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


def test_random_forest_trains_on_all_rows_with_bounded_partition_size(
    spark, monkeypatch
):
    original_fit = importance.fit_on_inputs
    partition_sizes = []

    def spy_fit(estimator, inputs, train_df):
        partition_sizes.extend(
            collect_sorted_rows(
                train_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        return original_fit(estimator, inputs, train_df)

    monkeypatch.setattr(importance, "fit_on_inputs", spy_fit)
    monkeypatch.setattr(importance, "_CELLS_PER_TASK", 300)
    df = spark.range(400, numPartitions=1).selectExpr(
        "id % 2 AS seo_has_done", "int(id % 2) AS churned"
    )
    ranked = importance.compute_feature_importance(
        df, df, [ModelInput("seo", "has_done", None, "{value}")], trees=2
    )
    assert partition_sizes == [(100,)] * 4
    assert collect_sorted_rows(ranked, "importance", "test_auc") == [(1.0, 1.0)]


def test_time_split_does_not_materialise_train_test_gap(spark):
    train_df, test_df = _split_by_time(
        spark.range(40).selectExpr("date_add(DATE '2014-05-01', int(id)) AS day")
    )
    assert (train_df.count(), test_df.count()) == (4, 9)
    assert spark.read.parquet(*train_df.inputFiles()).count() == 4 + 9

"""Test that sketch-based reports stay within their error bounds on inputs large enough to force approximation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsekit import WEB_PRODUCT
from lapsekit.definitions import load_sql_definition
from lapsekit.reports import queries, sketches
from lapsekit.reports.engagement import active_users_by_period
from lapsekit.reports.quality import heavy_users
from tests.logs import day, collect_sorted_rows

TWO_WEEK_SPEC = WEB_PRODUCT.between(day("2014-03-03"), day("2014-03-17"))


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate events for 300,000 users: the first 200,000 are active in week one and the last 200,000 in week two."""
    week1_users = spark.range(200_000)
    week2_users = spark.range(100_000, 300_000)
    user_days = week1_users.selectExpr("id", "id % 7 AS days").union(
        week2_users.selectExpr("id", "7 + id % 7")
    )
    return user_days.selectExpr(
        "id AS user_id", "TIMESTAMP_NTZ '2014-03-03' + INTERVAL 24 HOURS * days AS ts"
    )


def test_active_users_from_daily_sketches(crowd):
    daily_sketches = sketches.daily_sketches(crowd).cache()
    estimates = collect_sorted_rows(
        sketches.estimate_active_users(daily_sketches, TWO_WEEK_SPEC)
    )
    exact = collect_sorted_rows(
        active_users_by_period(crowd, TWO_WEEK_SPEC), "day", "period_id", "active_users"
    )
    assert estimates == [
        (*key, pytest.approx(n_users, rel=0.03)) for *key, n_users in exact
    ]
    assert daily_sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000


def test_shared_users_from_weekly_sketches(crowd):
    estimates = collect_sorted_rows(
        sketches.estimate_shared_users(sketches.weekly_sketches(crowd), TWO_WEEK_SPEC)
    )
    assert [n_users for *_, n_users in estimates] == pytest.approx(
        [200_000, 100_000, 0, 200_000, 0, 0], rel=0.03
    )


def test_detects_heavy_users_in_skewed_data(spark):
    user_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 WHEN id % 600 IN (5, 7) THEN -3 ELSE id END"
    events = spark.range(600_000).selectExpr(
        f"{user_id_expr} AS user_id", "'eduse' AS action"
    )
    anonymous_events = spark.range(50_000).selectExpr("NULL", "'eduse'")
    assert collect_sorted_rows(heavy_users(events.union(anonymous_events))) == [
        ("eduse", -2, pytest.approx(3_000, abs=600), 600_000),
        ("eduse", -1, pytest.approx(200_000, abs=600), 600_000),
    ]


def test_estimated_active_users_on_sample_data(spark, odd_dir, odd_db):
    exact = sorted(
        odd_db.sql(
            load_sql_definition("lapsekit.reports", "active_users_by_period")
        ).fetchall()
    )
    estimates = collect_sorted_rows(
        queries.approx_active_users_by_period(spark, odd_dir)
    )
    assert estimates == [
        (*key, pytest.approx(n_users, rel=0.05)) for *key, n_users, _ in exact
    ]


def test_estimated_retention_on_sample_data(spark, odd_dir, odd_db):
    exact = sorted(
        odd_db.sql(
            load_sql_definition("lapsekit.reports", "users_shared_by_weeks")
        ).fetchall()
    )
    estimates = collect_sorted_rows(queries.approx_retention_matrix(spark, odd_dir))
    assert len(estimates) == 435
    assert estimates == [
        (*weeks, pytest.approx(n_shared, abs=0.03 * n_union))
        for *weeks, n_shared, n_union in exact
    ]


def test_heavy_users_on_sample_data(spark, odd_dir, odd_db):
    exact = odd_db.sql(
        load_sql_definition("lapsekit.plans", "rows_per_action_and_user")
    ).filter("user_id IS NOT NULL")
    row_counts = exact.select(
        "action, user_id, n_rows, sum(n_rows) OVER (PARTITION BY action)"
    ).fetchall()
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_heavy_users(spark, odd_dir))
    }
    for action, user_id, n_rows, total in row_counts:
        if (action, user_id) in reported:
            assert n_rows >= 0.004 * total
            assert reported.pop((action, user_id)) == (
                pytest.approx(n_rows, abs=0.001 * total),
                total,
            )
        else:
            assert n_rows < 0.005 * total
    assert not reported


def test_feature_quantiles_on_sample_data(spark, sample_dir, sample_db):
    counts = (
        sample_db.sql(load_sql_definition("lapsekit.operators", "action_counts"))
        .filter("n_events > 0")
        .df()
    )
    values_by_feature = {
        key: group.to_numpy()
        for key, group in counts.groupby(["action", "lookback"]).n_events
    }
    estimates = collect_sorted_rows(queries.approx_feature_quantiles(spark, sample_dir))
    assert len(estimates) == 275
    for action, lookback, percentile, n_positive, estimate in estimates:
        values = values_by_feature[action, lookback]
        assert n_positive == len(values)
        assert estimate in values
        assert (
            100 * np.mean(values < estimate) - 0.5
            <= percentile
            <= 100 * np.mean(values <= estimate) + 0.5
        )

from dataclasses import replace
from pathlib import Path

import pytest
from lapsekit.sources.action_tables import SourceError, read_events, stack_actions
from lapsekit.sources.feed import rejected_rows, valid_deliveries
from tests.logs import (
    EDGE_CASE_DELIVERIES,
    SMALL_SPEC,
    add_events,
    day,
    feed_frame,
    parse_datetime,
    collect_sorted_rows,
)

NOW = "TIMESTAMP_NTZ '2014-03-01 10:00:00'"


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (f"{NOW} AS time, 'pro' AS plan", "eduse has no column id"),
        (f"1 AS id, {NOW} AS time", "eduse has no column plan"),
        (f"1.5 AS id, {NOW} AS time, 'pro' AS plan", "eduse: id must be"),
        ("1 AS id, '2014-03-01' AS time, 'pro' AS plan", "eduse: time must be"),
        ("1 AS id, current_timestamp() AS time, 'pro' AS plan", "without time zone"),
    ],
)
def test_invalid_schema_error_includes_table_name(spark, columns, complaint):
    with pytest.raises(SourceError, match=complaint):
        stack_actions({"eduse": spark.sql(f"SELECT {columns}")}, SMALL_SPEC)


def test_mixed_string_and_integer_ids_are_rejected(spark):
    tables = {
        "ed20": spark.sql(f"SELECT '1' AS id, {NOW} AS time"),
        "seo": spark.sql(f"SELECT 1 AS id, {NOW} AS time"),
    }
    with pytest.raises(SourceError, match="text in ed20"):
        stack_actions(tables, SMALL_SPEC)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="table ed50"):
        read_events(
            spark,
            add_events(tmp_path, [], SMALL_SPEC),
            replace(SMALL_SPEC, actions=(*SMALL_SPEC.actions, "ed50")),
        )


def test_feed_accepts_only_valid_timestamps_in_exact_format(spark):
    feed_df = feed_frame(spark, EDGE_CASE_DELIVERIES)
    accepted = dict(
        collect_sorted_rows(
            valid_deliveries(feed_df, SMALL_SPEC.actions), "delivery_id", "ts"
        )
    )
    assert list(accepted) == [1, 2, 3, 4, 5]
    assert (accepted[4], accepted[5]) == (
        parse_datetime("2014-03-09 02:30:00"),
        parse_datetime("0001-01-01 00:00:00"),
    )
    rejected = dict(
        collect_sorted_rows(
            rejected_rows(feed_df, SMALL_SPEC.actions), "delivery_id", "reason"
        )
    )
    assert rejected == dict.fromkeys(range(6, 11), "bad_time") | {11: "bad_action"}

"""Tests for reducing event summaries to the users and days a job needs."""

from lapsekit.operators.features import feature_matrix
from lapsekit.operators.summary import as_summary, recent_counts
from lapsekit.session import create_local_dataframe
from tests.logs import SMALL_SPEC, day, event_frame, collect_sorted_rows


def test_recent_counts_rolls_up_days_beyond_max_lookback_and_preserves_counts(spark):
    events = [
        (user_id, "eduse", f"2014-03-{n:02d} 10:00:00")
        for user_id in (1, 2)
        for n in range(1, 13)
        for _ in range(n)
    ]
    summary_df = as_summary(event_frame(spark, events))
    start_dates_df = create_local_dataframe(
        spark, [(1, day("2014-03-10"))], "user_id bigint, since date"
    )
    recent_df = recent_counts(summary_df, start_dates_df, max(SMALL_SPEC.lookbacks))
    assert collect_sorted_rows(recent_df.select("user_id", "day").distinct()) == [
        (1, day(f"2014-03-{n:02d}")) for n in range(7, 13)
    ]

    anchors_df = create_local_dataframe(
        spark,
        [(day("2014-03-10"), 1), (day("2014-03-12"), 1)],
        "day date, user_id bigint",
    )
    counts_df = feature_matrix(recent_df, SMALL_SPEC, ["count"], anchors_df)
    assert collect_sorted_rows(counts_df, "eduse_count_0", "eduse_count_2") == [
        (45, 17),
        (66, 21),
    ]

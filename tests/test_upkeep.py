"""Tests for incremental updates, single-day lookups and user erasure on warehouse tables."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from lapsekit.plans.erasure import IncompleteErasureError, erase_users
from lapsekit.plans.refresh import update
from lapsekit.plans.warehouse import StepFailedError, Warehouse
from lapsekit.session import create_local_dataframe
from lapsekit.sinks.table import Table
from tests.logs import data_file_mtimes, day, event_frame, collect_sorted_rows

EVENTS = [
    (1, "eduse", "2014-03-02 10:00:00", "free"),
    (1, "ed20", "2014-03-01 10:00:00"),
    (2, "eduse", "2014-03-02 10:00:00", None),
    (3, "eduse", "2014-03-05 10:00:00", "pro"),
    (4, "eduse", "2014-03-01 10:00:00", "pro"),
    (4, "eduse", "2014-03-08 10:00:00", "pro"),
    (5, "eduse", None, None),
    (6, "seo", "2014-03-02 00:00:00"),
    (None, "eduse", "2014-03-02 23:59:59", None),
]
DELIVERIES = [
    (
        1,
        "2014-08-01",
        "eduse",
        1,
        "2013-12-24 10:00:00",
        None,
    ),  # moves the first-seen date earlier
    (
        2,
        "2014-08-01",
        "eduse",
        2,
        "2014-03-29 10:00:00",
        "pro",
    ),  # reverses a churn label on the last day of its horizon
    (
        3,
        "2014-08-01",
        "eduse",
        3,
        "2014-03-05 11:00:00",
        "free",
    ),  # changes the latest plan of an existing active day
    (4, "2014-08-02", "ed20", 1, "2014-03-01 10:00:04", None),
    (5, "2014-08-02", "eduse", 5, "2014-03-09 10:00:00", "free"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/target", user_buckets=2)


def collect_user_tables(warehouse):
    excluded_tables = ("accepted", "quarantine")
    return {
        name: collect_sorted_rows(table.read().drop("appended"))
        for name, table in warehouse.user_tables().items()
        if name not in excluded_tables
    }


def users_in_files(folder):
    return {
        user_id
        for path in data_file_mtimes(folder)
        for user_id in pq.ParquetFile(path).read().to_pydict().get("user_id", ())
    }


def test_interrupted_erasure_loses_no_rows_and_reports_leftover_copy(
    spark, warehouse, monkeypatch
):
    table = warehouse.events
    requests_df = create_local_dataframe(spark, [(4,)], "user_id bigint")
    original_write = Table._write
    table.replace(event_frame(spark, EVENTS))

    def fail_during_overwrite(self, df, mode, *args, **kwargs):
        original_write(
            self, df.limit(1) if mode == "overwrite" else df, mode, *args, **kwargs
        )
        if mode == "overwrite":
            raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(StepFailedError, match="events"):
        patch.setattr(Table, "_write", fail_during_overwrite)
        erase_users({"events": table}, requests_df)
    assert table.read().count() == 7
    with pytest.raises(IncompleteErasureError, match="events/copy-"):
        erase_users({"events": table}, requests_df)
    assert (
        table.is_compact()
        and table.read().count() == 7
        and 4 not in users_in_files(warehouse.root)
    )

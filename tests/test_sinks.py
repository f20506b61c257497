from operator import add

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lapsekit.session import scratch_folder, create_local_dataframe
from lapsekit.sinks.clustered import ClusteredTable
from lapsekit.sinks.files import FileSystemClient, CommitLog
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import by_month, by_value, partition_glob
from lapsekit.sinks.sieve import apply_bloom_filter
from lapsekit.sinks.stored import IncompleteOutputError
from lapsekit.sinks.table import DailyTable, Table
from tests.logs import (
    data_file_mtimes,
    day,
    event_frame,
    parse_datetime,
    only_readable,
    collect_sorted_rows,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "name string, n bigint")


def with_write_failure(df):
    return df.repartition(1).withColumn(
        "n", F.coalesce(F.raise_error("disk full").cast("long"), "n")
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "work")
    second = scratch_folder(spark, "work")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_replace_create_if_absent_and_append(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.create_if_absent(pairs(("a", 1)))
    table.create_if_absent(pairs(("b", 2)))
    table.append(pairs(("c", 3)).select("n", "name"))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 3)]
    with pytest.raises(ValueError, match="has the columns"):
        table.append(pairs(("d", 4)).drop("n"))
    table.replace(pairs())
    assert collect_sorted_rows(table.read()) == []


def test_replace_does_not_overwrite_non_table_directory(spark, tmp_path, pairs):
    (tmp_path / "rows").mkdir()
    (tmp_path / "rows" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(pairs(("a", 1)))
    assert (tmp_path / "rows" / "notes.txt").read_text() == "keep"


def test_partially_written_table_is_treated_as_absent(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.replace(pairs(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        table.replace(with_write_failure(pairs(("b", 2))))
    with pytest.raises(IncompleteOutputError):
        table.read()
    table.create_if_absent(pairs(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("c", 3)]


def test_append_missing_uses_null_safe_equality(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.append_missing(pairs((None, None), ("a", 1)), ["name", "n"])
    mtimes_before = data_file_mtimes(tmp_path)
    table.append_missing(pairs((None, None), ("", None), ("a", 1)), ["name", "n"])
    assert collect_sorted_rows(table.read()) == [(None, None), ("", None), ("a", 1)]
    assert mtimes_before.items() <= data_file_mtimes(tmp_path).items()


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path), partition_by=["name"])
    table.replace_partitions(
        pairs(("a", 1), ("b", 2), ("c", 3)), [["a"], ["b"], ["c"]], run=1
    )
    mtimes_before = data_file_mtimes(f"{table.rows_path}/name=a")
    table.replace_partitions(pairs(("b", 20)), [["b"], ["c"], ["d"]], run=2)

    assert collect_sorted_rows(spark.read.parquet(table.rows_path), "name", "n") == [
        ("a", 1),
        ("b", 20),
    ]
    assert data_file_mtimes(f"{table.rows_path}/name=a") == mtimes_before
    assert table.finished([["a"], ["d"], ["e"]]) == {
        ("a",): {"run": 1},
        ("d",): {"run": 2},
    }
    assert [collect_sorted_rows(table.read_partition(name)) for name in "bcd"] == [
        [("b", 20)],
        [],
        [],
    ]


def test_partially_written_partition_is_not_marked_finished(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), partition_by=["name"])
    table.replace(pairs(("a", 1), ("b", 2)), [["a"], ["b"]])
    with pytest.raises(SparkRuntimeException):
        table.replace_partitions(with_write_failure(pairs(("b", 20))), [["b"]])
    assert list(table.finished([["a"], ["b"]])) == [("a",)]
    assert collect_sorted_rows(table.read_partition("a")) == [("a", 1)]
    with pytest.raises(IncompleteOutputError, match="name=b"):
        table.read()


def test_admit_deduplicates_across_batches_and_reads_only_affected_partitions(
    spark, tmp_path
):
    first, second, third = [
        (1, "eduse", "2014-03-01"),
        (2, "eduse", None),
        (3, "eduse", "2014-03-01 23:59:59"),
    ]
    table = DailyTable(spark, str(tmp_path), "ts", sort_by=["user_id"])
    table.admit(
        event_frame(spark, [first, second, (4, "eduse", "2014-03-02")]),
        ["user_id", "ts"],
        0,
    )
    with only_readable(tmp_path, "on_day=(2014-03-01|none)"):
        for _ in range(2):
            inserted_df = table.admit(
                event_frame(spark, [first, second, third, third]), ["user_id", "ts"], 1
            )
            assert collect_sorted_rows(inserted_df, "user_id") == [(3,)]
    assert table.read().count() == 4


def input_partition_folders(df):
    return {file.split("/")[-2] for file in df.inputFiles()}


def test_partition_glob_lists_safe_values_and_stops_at_last_filtered_column():
    partition_cols = ["bucket", "name", "month"]
    assert partition_glob({"bucket": [3, 12]}, partition_cols) == "bucket={3,12}"
    assert (
        partition_glob({"name": ["a", "b,c"], "month": ["2014-03"]}, partition_cols)
        == "bucket=*/name=*/month={2014-03}"
    )


def test_read_days_prunes_partitions(spark, tmp_path):
    events = [
        (1, "eduse", "2014-03-01"),
        (2, "seo", "2014-03-01"),
        (3, "seo", "2014-03-02"),
        (4, "seo", None),
    ]
    table = DailyTable(
        spark, str(tmp_path), "ts", sort_by=["user_id"], partition_by=["action"]
    )
    table.replace(event_frame(spark, events))
    df = table.read_days(["2014-03-01", "2015-01-01", "none"])
    assert input_partition_folders(df) == {"on_day=2014-03-01", "on_day=none"}
    assert collect_sorted_rows(df, "user_id", "action") == [
        (1, "eduse"),
        (2, "seo"),
        (4, "seo"),
    ]
    assert collect_sorted_rows(table.read_days([])) == []


def test_keyed_lookup_prunes_partitions_with_escaped_values(spark, tmp_path):
    events = [
        (1, "a=b,c", "2014-03-01"),
        (2, "a=b,c", "2014-04-01"),
        (3, "seo", "2014-03-02"),
    ]
    table = KeyedTable(
        spark, str(tmp_path), ["action", "ts"], [by_value("action"), by_month("ts")]
    )
    table.replace(event_frame(spark, events))
    table.upsert(event_frame(spark, [(4, "seo", "2014-05-01")]))
    df = table.lookup(event_frame(spark, events[:1]), "action", "ts")
    assert input_partition_folders(df) == {"in_month=2014-03"}
    assert collect_sorted_rows(df, "user_id", "action") == [(1, "a=b,c")]


def test_commit_log_finds_latest_entry_without_listing_files(
    spark, tmp_path, monkeypatch
):
    commit_log = CommitLog(FileSystemClient(spark, str(tmp_path)), str(tmp_path))
    checked_paths = []
    original_exists = FileSystemClient.exists
    for version in range(1, 1001):
        (tmp_path / f"{version:010d}.json").write_text(f'{{"n": {version}}}')
    monkeypatch.setattr(
        FileSystemClient,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    monkeypatch.delattr(FileSystemClient, "last_match")
    monkeypatch.delattr(FileSystemClient, "matches")
    assert commit_log.latest() == {"n": 1000} and len(checked_paths) <= 20


def test_upserts_are_merged_on_read_until_compaction(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.replace(pairs(("a", 1), ("b", 2), ("b", 3)))
    base_mtimes = data_file_mtimes(table.rows_path)
    table.upsert(pairs(("b", 20), ("c", 4)), ["name"])
    table.upsert(pairs(("c", 5), ("c", 6)), ["name"])
    expected = [("a", 1), ("b", 20), ("c", 5), ("c", 6)]
    assert (collect_sorted_rows(table.read()), data_file_mtimes(table.rows_path)) == (
        expected,
        base_mtimes,
    )
    table.compact()
    assert collect_sorted_rows(spark.read.parquet(table.rows_path)) == expected
    assert table.is_compact() and len(table.retired_folders()) == 1


def test_tail_upserts_replace_later_rows_and_are_read_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def make_df(*rows):
        return create_local_dataframe(
            spark, rows, "name string, n int, owner bigint, value int"
        )

    def upsert(start, *rows):
        table.upsert(
            make_df(*rows),
            ["n", "owner"],
            create_local_dataframe(spark, [start], "n int, owner bigint"),
        )

    monkeypatch.setattr("lapsekit.sinks.table._MAX_TAIL_LAYERS", 2)
    table = Table(spark, str(tmp_path), partition_by=["name"])
    table.replace(
        make_df(("a", 1, 7, 0), ("a", 2, 7, 0), ("b", 3, 7, 0), ("b", 3, 8, 0)),
        [["a"], ["b"]],
    )
    upsert((2, 7), ("a", 2, 7, 1), ("b", 4, 7, 1))
    upsert((4, 7), ("b", 4, 7, 2))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 7, 0),
        ("a", 2, 7, 1),
        ("b", 3, 8, 0),
        ("b", 4, 7, 2),
    ]
    assert collect_sorted_rows(table.read_partition("b")) == [
        ("b", 3, 8, 0),
        ("b", 4, 7, 2),
    ]
    table.read().explain()
    assert "hashpartitioning" not in capsys.readouterr().out

    upsert((1, 8))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 7, 0),
        ("a", 2, 7, 1),
        ("b", 4, 7, 2),
    ]
    assert len(table.retired_folders()) == 3
    table.supersede(make_df(("a", 5, 9, 3)))
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.read_partition("b")),
    ) == ([("a", 5, 9, 3)], [])
    upsert((6, 9), ("b", 6, 9, 4))
    table.compact()
    assert table.is_compact() and collect_sorted_rows(table.read()) == [
        ("a", 5, 9, 3),
        ("b", 6, 9, 4),
    ]


def test_rewrite_recovers_from_failure_between_file_moves(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    original_move = FileSystemClient.move
    moved_paths = []
    table.replace(spark.range(40, numPartitions=4))

    def fail_after_first_move(fs, path, target):
        if moved_paths:
            raise OSError("connection lost")
        original_move(fs, path, target)
        moved_paths.append(target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(FileSystemClient, "move", fail_after_first_move)
        table.rewrite(lambda df: df.filter("id % 2 = 0"))
    expected = [(n,) for n in range(0, 40, 2)]
    assert collect_sorted_rows(table.read()) == expected and not table.is_compact()
    table.compact()
    assert (
        collect_sorted_rows(spark.read.parquet(table.rows_path)) == expected
        and table.is_compact()
    )


def count_files_read(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_clustered_table_prunes_files_by_user_and_time(spark, tmp_path, id_type):
    to_user_id = {"bigint": int, "string": str}[id_type]
    timestamps = [None, *[f"2014-0{month}-28 23:59:59" for month in (1, 2, 3)]]
    events = [(to_user_id(n), "eduse", ts) for n in range(40) for ts in timestamps]
    events_df = event_frame(spark, [*events, events[0], (None, "eduse", None)], id_type)
    ClusteredTable(spark, str(tmp_path), "ts", buckets=5).replace(events_df)

    table = ClusteredTable(spark, str(tmp_path), "ts")
    date_range = (day("2014-02-10"), day("2014-02-28"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(events_df)
    assert collect_sorted_rows(table.read(to_user_id(7), date_range)) == [
        (to_user_id(7), "eduse", parse_datetime("2014-02-28 23:59:59"), None)
    ]
    assert [table.read(to_user_id(7)).count(), table.read(days=date_range).count()] == [
        4,
        40,
    ]
    lookups = [
        table.read(),
        table.read(days=date_range),
        table.read(to_user_id(7)),
        table.read(to_user_id(7), date_range),
    ]
    assert [count_files_read(lookup) for lookup in lookups] == [5, 1, 1, 1]


def test_upserts_preserve_earlier_read_snapshots(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.upsert(pairs(("a", 1), ("b", 2)))
    snapshot_df = table.read()
    table.upsert(pairs(("b", 20), ("c", 3)))
    table.upsert(pairs(("b", None)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", None), ("c", 3)]
    assert collect_sorted_rows(
        table.lookup(pairs(("a", 0), ("b", 0), ("b", 1), ("z", 0)), "name")
    ) == [("a", 1), ("b", None)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2)]


def test_batch_is_merged_exactly_once_despite_failures_and_replays(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.merge(pairs(("a", 1)), {"n": add}, batch=0)
    with pytest.raises(SparkRuntimeException):
        table.merge(with_write_failure(pairs(("a", 10))), {"n": add}, batch=1)
    assert (table.last_batch, collect_sorted_rows(table.read())) == (0, [("a", 1)])
    for _ in range(2):
        table.merge(pairs(("a", 10), ("b", 2)), {"n": add}, batch=1)
    assert collect_sorted_rows(table.read()) == [("a", 11), ("b", 2)]


@pytest.mark.parametrize("size", [3, 20_000], ids=["into the base", "into one overlay"])
def test_compaction_preserves_updates_and_deletes(spark, tmp_path, pairs, size):
    table = KeyedTable(spark, str(tmp_path), ["name"], max_overlays=2)
    table.replace(spark.range(size).selectExpr("string(id) AS name", "id AS n"))
    table.reconcile(stored=pairs(("0", 0)), wanted=pairs())
    table.upsert(pairs(("1", -1)))
    table.upsert(pairs(("1", -2)), batch=5)
    assert collect_sorted_rows(table.read().filter("n < 3")) == [("1", -2), ("2", 2)]
    assert (table.read().count(), table.last_batch) == (size - 1, 5)
    assert len(table.retired_folders()) == (4 if size == 3 else 3)


def test_wide_rows_are_written_without_repartitioning(spark, tmp_path, pairs):
    table = KeyedTable(
        spark, str(tmp_path), ["name", "n"], [by_value("name")], is_wide=True
    )
    table.replace(
        spark.range(6, numPartitions=3).selectExpr(
            "IF(id % 2 = 0, 'a', 'b') AS name", "id AS n"
        )
    )
    assert len(data_file_mtimes(tmp_path)) == 3 * 2
    table.upsert(pairs(("b", 1), ("b", 7)))
    assert collect_sorted_rows(table.lookup(pairs(("b", 0)), "name"), "n") == [
        (1,),
        (3,),
        (5,),
        (7,),
    ]


def test_large_lookup_uses_bloom_filter_without_false_negatives(
    spark, tmp_path, capsys
):
    df = spark.range(300_000).selectExpr(
        "id AS n", "IF(id % 3 = 0, NULL, string(id)) AS name"
    )
    keys_df = df.filter("n % 10 = 0")
    assert (
        keys_df.exceptAll(apply_bloom_filter(df, keys_df)).isEmpty()
        and apply_bloom_filter(df, keys_df).count() < 40_000
    )

    table = KeyedTable(spark, str(tmp_path), ["n"])
    table.replace(df)
    matched_df = table.read(keys_df.select("n"))
    matched_df.explain()
    assert "sieve_bits" in capsys.readouterr().out
    assert (
        collect_sorted_rows(matched_df)
        == collect_sorted_rows(table.read(keys_df.selectExpr("int(n) AS n")))
        == collect_sorted_rows(keys_df)
    )

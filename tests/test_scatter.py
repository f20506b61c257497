"""Test that partitioned writes stream rows to their output files without buffering a task's entire input."""

import time

import pytest
from pyspark.sql import functions as F

from lapsekit.sinks.table import Table
from tests.logs import collect_sorted_rows


@pytest.fixture
def watched(spark, tmp_path):
    """Return a single-task DataFrame for three output partitions. Its last row counts the files already opened."""

    def count_open_files(row_id):
        if row_id < 89_999:
            return 0
        deadline = time.monotonic() + 30
        while (
            n_files := len(list(tmp_path.rglob("*.parquet")))
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        return n_files

    df = spark.range(90_000, numPartitions=1).selectExpr("id", "int(id % 3) AS part")
    return df.withColumn(
        "open_files", F.udf(count_open_files, "int", useArrow=False)("id")
    )


def sizes(table):
    return collect_sorted_rows(
        table.read()
        .groupBy("part")
        .agg(F.count("*").alias("n"), F.max("open_files").alias("open_files"))
    )


def test_replace_writes_without_buffering_all_rows(spark, tmp_path, watched):
    table = Table(spark, str(tmp_path), partition_by=["part"])
    table.replace(watched)
    assert sizes(table) == [(0, 30_000, 0), (1, 30_000, 0), (2, 30_000, 3)]


def test_replace_partitions_writes_without_buffering_all_rows(spark, tmp_path, watched):
    table = Table(spark, str(tmp_path), partition_by=["part"])
    partitions = [(0,), (1,), (2,)]
    table.replace_partitions(watched, partitions, run=2)
    assert sizes(table) == [(0, 30_000, 0), (1, 30_000, 0), (2, 30_000, 3)]
    assert table.finished(partitions) == dict.fromkeys(partitions, {"run": 2})

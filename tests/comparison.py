"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


@contextmanager
def running(
    spark: SparkSession, data_dirs: Mapping[Callable, str]
) -> Iterator[dict[Callable, Future[pa.Table]]]:
    """Run the queries concurrently on their data directories, since each mostly uses one core on small inputs."""

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dirs[query]).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {query: pool.submit(run_query, query) for query in data_dirs}
    finally:
        pool.shutdown(cancel_futures=True)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-10, atol=1e-13, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual[name], expected[name], strict=True)
                )
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )

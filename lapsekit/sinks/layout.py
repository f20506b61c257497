"""Partition columns derived from source columns, so a batch can determine which partitions it touches."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 16
PartitionSelection = dict[str, list]
"""Maps each partition column to its selected values. Omitted columns are not filtered."""


class PartitionField(NamedTuple):
    """A partition column ``name``, derived from the ``source`` column by the non-null SQL expression ``value``."""

    name: str
    source: str
    value: str


def by_value(column: str) -> PartitionField:
    return PartitionField(column, column, column)


def by_day(column: str) -> PartitionField:
    return PartitionField("on_day", column, f"coalesce(string(date({column})), 'none')")


def by_month(column: str) -> PartitionField:
    return PartitionField(
        "in_month", column, f"coalesce(left(string(date({column})), 7), 'none')"
    )


def by_user(num_buckets: int) -> PartitionField:
    """Hash-partition by user ID. IDs are hashed as strings, so the bucket does not depend on integer width."""
    return PartitionField(
        "user_bucket", "user_id", f"int(pmod(xxhash64(string(user_id)), {num_buckets}))"
    )


def with_partition_columns(
    df: DataFrame, layout: Sequence[PartitionField]
) -> DataFrame:
    """Add a column to ``df`` for each partition field."""
    return df.withColumns({field.name: F.expr(field.value) for field in layout})


def collect_partition_values(
    df: DataFrame, layout: Sequence[PartitionField]
) -> PartitionSelection:
    """Collect the distinct values of each partition field whose source column is in ``df``. Cardinality is low."""
    aggs = [
        F.collect_set(F.expr(field.value)).alias(field.name)
        for field in layout
        if field.source in df.columns
    ]
    return df.agg(*aggs).first().asDict() if aggs else {}


def partition_filter(selection: PartitionSelection) -> Column:
    """Build a predicate that lets Spark prune the partitions outside ``selection``."""
    return reduce(
        and_,
        [F.col(name).isin(values) for name, values in selection.items()],
        F.lit(True),
    )


def partition_glob(selection: PartitionSelection, columns: Sequence[str]) -> str:
    """Build a glob that finds the selected partitions without listing the files of any others.

    The glob ends at the deepest partition column in ``selection``. A column gets a wildcard if Spark might escape
    or format one of its values differently in a directory name.
    """

    def glob_segment(column: str) -> str:
        values = selection.get(column, [None])
        if all(
            type(value) in (int, str) and re.fullmatch(r"[\w-]+", str(value), re.ASCII)
            for value in values
        ):
            return f"{column}={{{','.join(map(str, values))}}}"
        return f"{column}=*"

    return "/".join(
        map(glob_segment, columns[: max(map(columns.index, selection), default=-1) + 1])
    )


def cluster_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Rebalance and sort ``df`` to write few files per partition, while splitting large partitions across tasks."""
    sort_columns = dict.fromkeys([*partition_by, *sort_by])
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*sort_columns)

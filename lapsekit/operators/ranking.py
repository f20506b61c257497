"""Distributed global ranking that avoids moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.session import materialize


def with_rank(df: DataFrame, order_by: Sequence[Column], rank_column: str) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_by``, which should have no ties.

    Rows are range-partitioned, ranked within each partition, and offset by the sizes of the preceding partitions.
    Range bounds are sampled, so the partitioning is materialized first to keep it stable across task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id()),
        "ranges",
    )
    partition_sizes = dict(partitioned.groupBy("range_no").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset = F.expr(
        f"array({', '.join(f'{rows_before}L' for rows_before in offsets)})[range_no]"
    )
    local_rank = F.row_number().over(Window.partitionBy("range_no").orderBy(*order_by))
    return partitioned.withColumn(rank_column, offset + local_rank).drop("range_no")

"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size, and Spark cogroups every
block with every shard; nothing is broadcast. Each task runs a tiled matrix multiplication and keeps only each query's
top matches per tile. Per-shard results are then merged by tree aggregation, with at most ``fan_in`` lists per query
in each merge.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lapsekit.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    ranges,
    records,
)

INT64_MAX = 2**63 - 1


@dataclass(frozen=True)
class TilingConfig:
    """Partition sizes, tile sizes and merge fan-in. These settings do not affect the results."""

    block_values: int = 1 << 21
    shard_values: int = 1 << 19
    tile_queries: int = 256
    tile_candidates: int = 4096
    fan_in: int = 16

    def __post_init__(self) -> None:
        if (
            self.fan_in < 2
            or min(
                self.block_values,
                self.shard_values,
                self.tile_queries,
                self.tile_candidates,
            )
            < 1
        ):
            raise ValueError("sizes must be positive, and fan_in at least 2")


def _is_finite(vector: Column) -> Column:
    return F.forall(
        vector,
        lambda value: F.coalesce(
            F.abs(value.cast("double")) < float("inf"), F.lit(False)
        ),
    )


def quantize(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component, or return null if any component is null or non-finite."""
    return F.when(
        _is_finite(vector),
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a zero-padded matrix with one row per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[owners(lengths), ranges(0, lengths)] = values
    return matrix


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer inputs use the fast floating-point path only when it is exact."""
    n_dims = min(queries.shape[1], candidates.shape[1])
    queries = queries[:, :n_dims]
    candidates = candidates[:, :n_dims]
    if queries.dtype.kind == "f":
        return np.nan_to_num(queries @ candidates.T)
    left = queries.astype(float)
    right = candidates.astype(float)
    if n_dims * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T, -INT64_MAX, INT64_MAX
    ).astype(np.int64)


def _select_top_scores(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores, unsorted. Ties go to the lower column index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= n_remaining)
    )


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    """Keep the row with the smallest digest per ID, sorted by ID. Duplicates are always routed to the same task."""
    table = table.sort_by([("id", "ascending"), ("digest", "ascending")])
    return table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, exclude_own: bool, tiling: TilingConfig
) -> pa.Table:
    """Return each query's top ``k`` matches in one shard as ``(loss, vec_id)``, where loss is the negated score."""
    queries = _deduplicate_by_id(queries)
    shard = _deduplicate_by_id(shard)
    query_ids = queries["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    query_matrix = _to_padded_matrix(queries["vector"])
    query_index = np.empty(0, np.int64)
    loss = np.empty(0, query_matrix.dtype)
    vec_id = np.empty(0, np.int64)
    for candidate_start in range(0, len(candidate_ids), tiling.tile_candidates):
        candidate_matrix = _to_padded_matrix(
            shard["vector"].slice(candidate_start, tiling.tile_candidates)
        )
        partial_results = [(query_index, loss, vec_id)]
        for query_start in range(0, len(query_ids), tiling.tile_queries):
            scores = _compute_inner_products(
                query_matrix[query_start : query_start + tiling.tile_queries],
                candidate_matrix,
            )
            rows, columns = _select_top_scores(scores, k + exclude_own)
            if exclude_own:
                is_not_self = (
                    query_ids[query_start + rows]
                    != candidate_ids[candidate_start + columns]
                )
                rows = rows[is_not_self]
                columns = columns[is_not_self]
            partial_results.append(
                (
                    query_start + rows,
                    -scores[rows, columns],
                    candidate_ids[candidate_start + columns],
                )
            )
        query_index, loss, vec_id = map(
            np.concatenate, zip(*partial_results, strict=True)
        )
        counts = np.bincount(query_index, minlength=len(query_ids))
        top_matches = np.lexsort((vec_id, loss, query_index))[
            ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
        ]
        query_index = query_index[top_matches]
        loss = loss[top_matches]
        vec_id = vec_id[top_matches]
    top_matches = to_list_array(
        records(loss=loss, vec_id=vec_id),
        np.bincount(query_index, minlength=len(query_ids)),
    )
    return pa.table(
        {"query_id": query_ids, "best": top_matches, "shard": queries["shard"]}
    )


def _partition_vectors(
    df: DataFrame, element_type: str, values_per_partition: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Return the valid vectors with their hash partition in ``partition_col``, and the number of partitions."""
    df = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("vector").cast(f"array<{element_type}>"),
    )
    valid_df = df.filter(F.col("id").isNotNull() & _is_finite(F.col("vector")))
    n_partitions = (
        valid_df.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    ) // values_per_partition + 1
    partition_id = F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")
    return (
        valid_df.withColumns(
            {partition_col: partition_id, "digest": F.xxhash64("vector")}
        ),
        n_partitions,
    )


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    exclude_own: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` candidates per query with the highest inner products.

    Both inputs need an integer ``vec_id`` and a ``vector``. Ranks start at 1, and ties go to the smaller ``vec_id``.
    Scores for integer vectors are exact and clamped to the 64-bit range; otherwise they are doubles.
    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by ID, using the vector hash as a tiebreaker. An empty input yields no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries_df, candidates_df)
    )
    element_type = "long" if is_integral else "double"
    queries_df, n_blocks = _partition_vectors(
        queries_df, element_type, tiling.block_values, "block"
    )
    candidates_df, n_shards = _partition_vectors(
        candidates_df, element_type, tiling.shard_values, "shard"
    )

    def explode_partition_ids(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    grouped_queries = queries_df.withColumn(
        "shard", explode_partition_ids(n_shards)
    ).groupBy("block", "shard")
    top_k_df = grouped_queries.cogroup(
        candidates_df.withColumn("block", explode_partition_ids(n_blocks)).groupBy(
            "block", "shard"
        )
    ).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, exclude_own, tiling),
        f"query_id long, best array<struct<loss: {element_type}, vec_id: long>>, shard int",
    )
    while n_shards > 1:
        n_shards = -(-n_shards // tiling.fan_in)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_k_df = top_k_df.groupBy(
            "query_id", (F.col("shard") % n_shards).alias("shard")
        ).agg(merged.alias("best"))
    ranked_df = top_k_df.select("query_id", F.posexplode("best"))
    return ranked_df.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )

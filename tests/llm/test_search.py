import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsekit.llm.search import INT64_MAX, TilingConfig, quantize, top_k
from lapsekit.session import create_local_dataframe

TINY_TILES = TilingConfig(
    block_values=20, shard_values=90, tile_queries=3, tile_candidates=8, fan_in=3
)


def brute_force_top_k(queries, candidates, k):
    def find_neighbours(query_id, query):
        scores = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        return sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]

    return [
        (query_id, rank, vec_id, score)
        for query_id, query in queries
        for rank, (score, vec_id) in enumerate(find_neighbours(query_id, query), 1)
    ]


@pytest.mark.parametrize("kind", ["long", "double"])
def test_top_k_breaks_ties_across_tiles_shards_and_merge_levels(spark, kind):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (200, 3)).tolist(), -100)
    )
    vectors = create_local_dataframe(
        spark, rows, f"vec_id long, vector array<{kind}>"
    ).withColumn("score", F.lit("clash"))
    neighbours = top_k(vectors.filter("vec_id % 10 = 0"), vectors, 5, tiling=TINY_TILES)
    assert sorted(neighbours.collect()) == brute_force_top_k(rows[::10], rows, 5)


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [(0, [1.0, -0.001]), (1, [0.5]), (2, []), (3, [0.5, 0.0, 9.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [1.0]),
        valid_rows[1],
    ]
    embeddings = create_local_dataframe(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors = embeddings.withColumn("vector", quantize(F.col("embedding"), 256))
    quantized_rows = [(0, [256, -1]), (1, [128]), (2, []), (3, [128, 0, 2304])]
    assert sorted(top_k(vectors, vectors, 5).collect()) == brute_force_top_k(
        quantized_rows, quantized_rows, 5
    )
    assert (
        top_k(vectors, vectors.limit(0), 5).isEmpty()
        and top_k(vectors.limit(0), vectors, 5).isEmpty()
    )


def test_scores_beyond_double_precision_stay_exact(spark):
    vectors = create_local_dataframe(
        spark,
        [(0, [2**30 + 1]), (1, [2**30 + 3]), (2, [2**62])],
        "vec_id long, vector array<long>",
    )
    neighbours = top_k(vectors.filter("vec_id = 0"), vectors, 3, exclude_own=False)
    assert [row.score for row in sorted(neighbours.collect())] == [
        INT64_MAX,
        (2**30 + 1) * (2**30 + 3),
        (2**30 + 1) ** 2,
    ]

"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.scratch import stored

EDGE_SCHEMA = "node long, root long"


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one star per local connected component."""
    edge_batches = [
        np.column_stack([batch["node"], batch["root"]]) for batch in batches
    ]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_leaf = nodes[roots] != nodes
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("root"), F.col("node")).alias("least")
    )
    return edges.join(min_neighbours, "node")


def _run_star_contraction_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours, then its smaller neighbours and itself, to its minimum neighbour."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    large_star = (
        _with_min_neighbour(symmetric_edges)
        .filter("root > node")
        .selectExpr("root AS node", "least AS root")
    )
    small_star = _with_min_neighbour(large_star).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return small_star.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: each node has at most one root, and no root has a parent."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, roots, is_root)"
    )
    return (
        roles.groupBy("node")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def find_connected_components(
    edges: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the smallest id in its component.

    ``edges`` has two id columns and is read twice. Each task first contracts about ``links_per_task`` edges locally.
    The star steps that follow use only aggregations and joins, so a node's neighbours never have to fit in one task.
    """
    num_partitions = edges.count() // links_per_task + 1
    typed_edges = edges.toDF("node", "root").selectExpr(
        "bigint(node) AS node", "bigint(root) AS root"
    )
    stars = stored(
        typed_edges.repartition(num_partitions).mapInArrow(
            _contract_partition, EDGE_SCHEMA
        ),
        "stars",
    )
    while not _is_star_forest(stars):
        stars = stored(_run_star_contraction_step(stars), "stars")
    return stars

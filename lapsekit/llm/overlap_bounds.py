"""Guaranteed upper bounds on the number of shingles a document shares with any other single document.

In a large cluster of heavily edited copies, nearly all pairs share a segment, but each copy's own edits mean that few
are similar. To prune these pairs, each document is hashed into one of 64 buckets ("colours"), and each shingle gets a
bitmask of the colours of the documents that contain it. The number of a document's shingles that occur in a given colour
is an upper bound on its overlap with any document of that colour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.arrays import (
    group_sums,
    owners,
    assign_hash_partitions,
    sum_by_group_id,
)
from lapsekit.llm.bundles import (
    COUNT_TYPE,
    Inbox,
    build_bundles,
    build_bundle_schema,
    decompress_byte_planes,
    keep,
    scatter_gather,
    compute_shard_count,
    compress_byte_planes,
)
from lapsekit.llm.pigeonhole import JaccardSimilarity

N_COLOURS = 64


def _hash_to_colour(doc_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(N_COLOURS)).cast("int")


def _bitwise_or_by_group(
    group_ids: np.ndarray, masks: np.ndarray, n_groups: int
) -> np.ndarray:
    merged_masks = np.zeros(n_groups, np.int64)
    np.bitwise_or.at(merged_masks, group_ids, masks)
    return merged_masks


def _merge_colour_masks(shard: Inbox) -> Iterator[pa.Table]:
    shingles, inverse = np.unique(shard["shingle"], return_inverse=True)
    doc_freqs = sum_by_group_id(inverse, shard["holders"], len(shingles))[inverse]
    colour_masks = _bitwise_or_by_group(inverse, shard["colours"], len(shingles))[
        inverse
    ]
    yield build_bundles(
        shard.target,
        shard.senders("shingle"),
        all_holders=doc_freqs,
        all_colours=colour_masks,
    )


def _count_by_colour(block: Inbox) -> Iterator[pa.Table]:
    sizes = block["size"]
    shingle_indices = decompress_byte_planes(block.column("places"), sizes.sum())
    shard_ids = decompress_byte_planes(
        block.column("homes"), shingle_indices.astype(np.int64).max(initial=-1) + 1
    )
    doc_freqs, colour_masks = (
        block.answers(name, shard_ids).to_numpy()
        for name in ("all_holders", "all_colours")
    )
    # If all documents containing a shingle have distinct colours, a document's own bit is only a self-match, so clear it.
    has_distinct_colours = doc_freqs == sum(
        colour_masks >> colour & 1 for colour in range(N_COLOURS)
    )
    other_doc_masks = (
        colour_masks[shingle_indices]
        ^ np.repeat(1 << block["colour"], sizes) * has_distinct_colours[shingle_indices]
    )
    counts = np.stack(
        [
            group_sums(other_doc_masks >> colour & 1, sizes)
            for colour in range(N_COLOURS)
        ],
        axis=1,
    )
    median_overlap = np.sort(counts, axis=1)[:, N_COLOURS // 2]
    above_median_mask = (
        (counts > median_overlap[:, None]) << np.arange(N_COLOURS)
    ).sum(axis=1)
    bounds = {
        "usual_overlap": median_overlap,
        "unusual_colours": above_median_mask,
        "most_overlap": counts.max(axis=1),
    }
    yield pa.table({"doc_id": block.column("doc_id"), **bounds})


def compute_overlap_bounds(
    docs: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    """Compute shingle overlap bounds for each ``doc_id``.

    ``usual_overlap`` is the median bound across colours, ``unusual_colours`` is a bitmask of the colours that exceed
    it, and ``most_overlap`` is the maximum bound.
    """
    n_shards = compute_shard_count(docs, 4 * block_bytes)

    def emit_shingle_masks(block_id: int, block: pa.RecordBatch) -> Iterator[pa.Table]:
        shingle_sets = similarity.hashed_sets(block["text"])
        doc_colours = block["colour"].to_numpy().astype(np.int64)
        shingles, shingle_indices, doc_freqs = np.unique(
            shingle_sets.hashes, return_inverse=True, return_counts=True
        )
        shard_ids = assign_hash_partitions(shingles, n_shards)
        colour_masks = _bitwise_or_by_group(
            shingle_indices, 1 << doc_colours[owners(shingle_sets.sizes)], len(shingles)
        )
        yield build_bundles(
            block_id,
            shard_ids,
            shingle=shingles.astype(np.int32),
            holders=doc_freqs,
            colours=colour_masks,
        )
        block_state = {
            "places": compress_byte_planes(shingle_indices.astype(np.int32)),
            "homes": compress_byte_planes(shard_ids.astype(np.int32)),
        }
        yield keep(
            block_id,
            doc_id=block["doc_id"],
            colour=doc_colours,
            size=shingle_sets.sizes,
            **block_state,
        )

    state_fields = {
        "doc_id": "long",
        "colour": "long",
        "size": "long",
        "places": "binary",
        "homes": "binary",
    }
    schemas = (
        build_bundle_schema(
            shingle="int", holders=COUNT_TYPE, colours="long", **state_fields
        ),
        build_bundle_schema(all_holders=COUNT_TYPE, all_colours="long"),
        "doc_id long, usual_overlap long, unusual_colours long, most_overlap long",
    )
    input_df = docs.select("doc_id", "text", _hash_to_colour("doc_id").alias("colour"))
    bounds_by_doc = scatter_gather(
        input_df,
        emit_shingle_masks,
        _merge_colour_masks,
        _count_by_colour,
        schemas,
        block_bytes,
    ).groupBy("doc_id")
    aggregations = {
        "usual_overlap": F.max,
        "unusual_colours": F.bit_or,
        "most_overlap": F.max,
    }
    return bounds_by_doc.agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )


def overlap_upper_bound(partner_id_col: str) -> Column:
    """Return the overlap bound for the document in ``partner_id_col``. Requires the ``compute_overlap_bounds`` columns."""
    is_above_median = F.getbit("unusual_colours", _hash_to_colour(partner_id_col)) == 1
    return F.when(is_above_median, F.col("most_overlap")).otherwise(
        F.col("usual_overlap")
    )

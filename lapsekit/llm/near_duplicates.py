"""Exact near-duplicate clustering using a Jaccard similarity join on word shingles.

1. Compute the lengths of the ``pigeonhole`` posting lists across the corpus and select the cheapest probes for each
   document. Most documents have no candidates and are pruned here. Documents with identical shingle sets are collapsed
   to one representative, and ``compute_overlap_bounds`` provides bounds for further pruning.
2. Join the probes to the inverted index in three passes: against the most central matching document, against one leader
   for each other group in a posting list, and against all remaining documents in other groups. Candidate pairs are
   verified on their text, and groups are merged after each pass.

These passes only skip pairs that are already connected, so the groups are exact, while a large cluster of near
duplicates costs about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.arrays import lengths_to_offsets, find_indices, sum_by_group_id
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
from lapsekit.llm.components import find_connected_components
from lapsekit.llm.overlap_bounds import overlap_upper_bound, compute_overlap_bounds
from lapsekit.llm.pigeonhole import PostingListLengths, JaccardSimilarity, plan_probes
from lapsekit.llm.scratch import ScratchTable, stored
from lapsekit.llm.texts import binary, make_text_udf, to_utf8_buffer

LIST_GROUP_KEY = ["list", "partner_members", "partner_root"]


def _count_posting_lengths(shard: Inbox) -> Iterator[pa.Table]:
    """Send each block the posting list lengths of its signatures that occur more than once, at least once as a subset."""
    signatures, subset_indices = np.unique(shard["subset"], return_inverse=True)
    deletion_indices = find_indices(shard["deletion"], signatures)
    subset_counts = sum_by_group_id(
        subset_indices, shard["subset_count"], len(signatures) + 1
    )
    deletion_counts = sum_by_group_id(
        deletion_indices, shard["deletion_count"], len(signatures) + 1
    )
    has_match = (subset_counts > 0) & (subset_counts + deletion_counts > 1)
    for name, indices in (("subset", subset_indices), ("deletion", deletion_indices)):
        matched = indices[has_match[indices]]
        lengths = {
            "signature": signatures[matched],
            "as_subset": subset_counts[matched],
            "as_deletion": deletion_counts[matched],
        }
        yield build_bundles(
            shard.target, shard.senders(name)[has_match[indices]], **lengths
        )


def _build_probe_plans(
    docs: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    """Return each document's shingle count, fingerprint and posting lists. Text is null for documents without probes."""
    n_shards = compute_shard_count(docs, 4 * block_bytes)

    def emit_signature_counts(
        block_id: int, block: pa.RecordBatch
    ) -> Iterator[pa.Table]:
        block_signatures = similarity.signatures(
            similarity.hashed_sets(block["text"]), n_shards
        )
        for name, signatures in (
            ("subset", block_signatures.subsets),
            ("deletion", block_signatures.deletions),
        ):
            unique_signatures, counts = np.unique(signatures, return_counts=True)
            yield build_bundles(
                block_id,
                unique_signatures >> 32,
                **{name: unique_signatures.astype(np.int32), f"{name}_count": counts},
            )
        data, offsets = to_utf8_buffer(block["text"])
        yield keep(
            block_id,
            doc_id=block["doc_id"],
            length=np.diff(offsets),
            text=compress_byte_planes(data),
        )

    def plan_block_probes(block: Inbox) -> Iterator[pa.Table]:
        offsets = lengths_to_offsets(block["length"])
        texts = binary(
            decompress_byte_planes(block.column("text"), offsets[-1]), offsets
        )
        shingle_sets = similarity.hashed_sets(texts)
        signatures = block.senders("signature") << 32 | block["signature"].view(
            np.uint32
        )
        lengths = PostingListLengths(
            signatures, block["as_subset"], block["as_deletion"]
        )
        plans = plan_probes(
            similarity.signatures(shingle_sets, n_shards), lengths, len(texts)
        )
        candidate_texts = pc.if_else(
            pc.greater(plans["probes"].value_lengths(), 0), texts, None
        )
        doc_columns = {
            "doc_id": block.column("doc_id"),
            "n_shingles": shingle_sets.sizes,
            "fingerprint": shingle_sets.fingerprints(),
        }
        yield pa.table({**doc_columns, **plans, "text": candidate_texts})

    count_fields = {
        "subset": "int",
        "subset_count": COUNT_TYPE,
        "deletion": "int",
        "deletion_count": COUNT_TYPE,
    }
    schemas = (
        build_bundle_schema(
            **count_fields, doc_id="long", length="long", text="binary"
        ),
        build_bundle_schema(
            signature="int", as_subset=COUNT_TYPE, as_deletion=COUNT_TYPE
        ),
        "doc_id long, n_shingles long, fingerprint binary, probes array<long>, entries array<long>, "
        "centrality double, text string",
    )
    input_df = docs.select(F.col("doc_id").cast("long"), "text")
    return scatter_gather(
        input_df,
        emit_signature_counts,
        _count_posting_lengths,
        plan_block_probes,
        schemas,
        block_bytes,
    )


def _build_nodes(
    plans_df: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    """Deduplicate the documents that have probes by shingle set, and add their overlap bounds."""
    candidates_df = plans_df.filter("text IS NOT NULL AND doc_id IS NOT NULL")
    join_keys = ["doc_id", "fingerprint"]
    canonical_df = candidates_df.join(
        candidates_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        join_keys,
    )
    row_num = F.row_number().over(Window.partitionBy(*join_keys).orderBy("n_shingles"))
    deduped_table = ScratchTable(
        canonical_df.withColumn("copy", row_num).filter("copy = 1").drop("copy"), "sets"
    )
    nodes = stored(
        deduped_table.rows.join(
            compute_overlap_bounds(deduped_table.rows, similarity, block_bytes),
            "doc_id",
        ),
        "nodes",
    )
    deduped_table.discard()
    return nodes


def _build_postings(nodes: DataFrame, *extra_cols: str) -> tuple[DataFrame, DataFrame]:
    """Explode nodes into probes and entries by posting ``list``. Both get ``extra_cols``, prefixed ``partner_`` in entries."""
    bound_cols = "usual_overlap", "unusual_colours", "most_overlap"
    probes = nodes.select(
        F.explode("probes").alias("list"),
        "doc_id",
        "n_shingles",
        *bound_cols,
        *extra_cols,
    )
    entries = nodes.select(
        F.explode("entries"), "centrality", "doc_id", "n_shingles", *extra_cols
    )
    return probes, entries.toDF(
        "list",
        "centrality",
        *[f"partner_{name}" for name in ("id", "size", *extra_cols)],
    )


def _max_by_centrality(*columns: str) -> list[Column]:
    return [F.max_by(name, "centrality").alias(name) for name in columns]


def _may_be_similar(similarity: JaccardSimilarity) -> Column:
    overlap = F.least(overlap_upper_bound("partner_id"), "partner_size")
    return 100 * overlap >= similarity.percent * (
        F.col("n_shingles") + F.col("partner_size") - overlap
    )


def _select_initial_candidates(
    probes: DataFrame, entries: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Select at most one candidate per document. A cluster's original has the most overlap, so it is compared first."""
    leaders_df = entries.groupBy("list").agg(
        *_max_by_centrality("partner_id", "partner_size", "centrality")
    )
    candidates_df = probes.join(leaders_df, "list").filter(
        (F.col("doc_id") != F.col("partner_id")) & _may_be_similar(similarity)
    )
    return candidates_df.groupBy("doc_id").agg(*_max_by_centrality("partner_id"))


def _group_sort_key(prefix: str = "") -> Column:
    """Return a sort key that orders groups by ascending size, breaking ties by root ID."""
    return F.struct(
        F.col(f"{prefix}members").alias("members"), F.col(f"{prefix}root").alias("root")
    )


def _get_unresolved_postings(
    nodes: DataFrame, groups_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the probes whose posting list contains a larger group than their own, and the entries of those lists.

    Probes match documents of any size, so only the smaller of two groups needs to probe. This filters out the members
    of a large cluster before they are joined to all the neighboring small groups.
    """
    sizes_df = groups_df.groupBy("root").agg(F.count("*").alias("members"))
    probes, entries = _build_postings(
        nodes.join(groups_df.join(sizes_df, "root"), "doc_id"), "members", "root"
    )
    list_groups_df = entries.select(
        "list", "partner_members", "partner_root"
    ).distinct()
    largest_group_df = list_groups_df.groupBy("list").agg(
        F.max(_group_sort_key("partner_")).alias("largest")
    )
    probes = stored(
        probes.join(largest_group_df, "list")
        .filter(_group_sort_key() < F.col("largest"))
        .hint("rebalance"),
        "open-probes",
    )
    return probes, stored(
        entries.join(probes, "list", "left_semi").hint("rebalance"), "open-entries"
    )


def _join_cross_group_leaders(probes: DataFrame, leaders_df: DataFrame) -> DataFrame:
    return probes.join(leaders_df, "list").filter(
        _group_sort_key() < _group_sort_key("partner_")
    )


def _expand_leader_candidates(
    probes: DataFrame, leaders_df: DataFrame, entries: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Expand each leader match to all entries the leader represents, skipping groups already merged in ``groups_df``."""
    multi_entry_df = leaders_df.filter("in_list > 1").join(
        groups_df.toDF("partner_id", "partner_now"), "partner_id"
    )
    matches_df = _join_cross_group_leaders(
        probes.join(groups_df.toDF("doc_id", "now"), "doc_id"),
        multi_entry_df.drop("partner_id", "partner_size"),
    )
    return matches_df.filter("now != partner_now").join(entries, LIST_GROUP_KEY)


def _verified(
    candidates_df: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify candidate pairs on their text and return ``doc_id, partner_id, similar``."""

    def compare_texts(texts: pa.Array, partner_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        pairs = zip(
            texts.cast(pa.large_binary()),
            partner_texts.cast(pa.large_binary()),
            strict=True,
        )
        return pa.array(
            [
                similarity.holds(
                    get_shingles(left.as_py()), get_shingles(right.as_py())
                )
                for left, right in pairs
            ]
        )

    texts_df = nodes.select("doc_id", "text")
    pairs_df = candidates_df.join(
        texts_df.toDF("partner_id", "partner_text"), "partner_id"
    ).join(texts_df, "doc_id")
    is_similar = make_text_udf(compare_texts, "boolean")("text", "partner_text")
    return stored(
        pairs_df.select("doc_id", "partner_id", is_similar.alias("similar")).hint(
            "rebalance"
        ),
        "compared",
    )


def _merge_groups(groups_df: DataFrame, comparisons_df: DataFrame) -> DataFrame:
    """Merge groups connected by similar pairs and return the updated ``doc_id, root`` mapping."""
    edges_df = comparisons_df.filter("similar")
    if edges_df.isEmpty():
        return groups_df
    group_edges_df = edges_df.join(groups_df, "doc_id").join(
        groups_df.toDF("partner_id", "other"), "partner_id"
    )
    root_mapping_df = find_connected_components(
        stored(group_edges_df.select("root", "other").hint("rebalance"), "links")
    ).toDF("root", "moved")
    merged_df = groups_df.join(root_mapping_df, "root", "left").select(
        "doc_id", F.coalesce("moved", "root").alias("root")
    )
    return stored(merged_df.hint("rebalance"), "groups")


def _cluster_nodes(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Cluster the nodes whose overlap bound can meet the similarity threshold, and return ``doc_id, root``."""
    nodes = nodes.filter(
        100 * F.col("most_overlap") >= similarity.percent * F.col("n_shingles")
    )
    comparisons_df = _verified(
        _select_initial_candidates(*_build_postings(nodes), similarity),
        nodes,
        similarity,
    )
    groups_df = _merge_groups(
        nodes.select("doc_id", F.col("doc_id").alias("root")), comparisons_df
    )

    def get_unverified_pairs(candidates_df: DataFrame) -> DataFrame:
        pairs_df = (
            candidates_df.filter(_may_be_similar(similarity))
            .select("doc_id", "partner_id")
            .distinct()
        )
        return pairs_df.join(comparisons_df, pairs_df.columns, "left_anti")

    probes, entries = _get_unresolved_postings(nodes, groups_df)
    leaders_df = entries.groupBy(LIST_GROUP_KEY)
    leaders_df = leaders_df.agg(
        *_max_by_centrality("partner_id", "partner_size"), F.count("*").alias("in_list")
    )
    leader_comparisons_df = _verified(
        get_unverified_pairs(_join_cross_group_leaders(probes, leaders_df)),
        nodes,
        similarity,
    )
    groups_df, comparisons_df = _merge_groups(
        groups_df, leader_comparisons_df
    ), comparisons_df.union(leader_comparisons_df)
    return _merge_groups(
        groups_df,
        _verified(
            get_unverified_pairs(
                _expand_leader_candidates(probes, leaders_df, entries, groups_df)
            ),
            nodes,
            similarity,
        ),
    )


def find_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Group near duplicates and return ``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest integer ID in the document's connected component of the similarity graph.

    Text is split on ASCII whitespace, and A-Z is lowercased. Text shorter than the shingle size forms a single shingle.
    Null text or text without words has no shingles and forms a singleton group. Rows with the same ``doc_id`` are
    treated as one document, but all are returned. Rows with a null ``doc_id`` add no edges and get a null
    ``component_id``.
    """
    plans_df = stored(_build_probe_plans(docs, similarity, block_bytes), "probe-plans")
    nodes = _build_nodes(plans_df, similarity, block_bytes)
    by_fingerprint = nodes.join(
        _cluster_nodes(nodes, similarity), "doc_id", "left"
    ).groupBy("fingerprint")
    roots_df = stored(
        by_fingerprint.agg(F.min(F.coalesce("root", "doc_id")).alias("root")).hint(
            "rebalance"
        ),
        "roots",
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return plans_df.join(roots_df, "fingerprint", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row per group, choosing the smallest ``doc_id``. All columns and all rows with a null ID are preserved."""
    duplicate_ids_df = (
        find_duplicate_groups(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    canonical_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids_df, "doc_id", "left_anti"
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduped_df = (
        canonical_df.filter("doc_id IS NOT NULL")
        .withColumn("copy", row_num)
        .filter("copy = 1")
        .select("row.*")
    )
    return deduped_df.union(docs.filter(F.col("doc_id").isNull()))

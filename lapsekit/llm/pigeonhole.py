"""Partition-based signatures for an exact Jaccard similarity join on shingle sets (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band hash-partitions the shingle universe into its own number of segments.
Two similar sets differ in at most ``h`` shingles. If one set's segments are assigned allowances of 0, 1 or 2 that sum
to ``h + 1``, the pigeonhole principle guarantees a segment in which the sets differ by less than its allowance. An
allowance of 1 requires equal subsets; 2 also permits one deletion. A set therefore finds *all* its matches, larger or
smaller, by probing an inverted index of segment subsets and their one-deletion neighbourhoods, and can allocate its
allowances to the segments with the shortest posting lists.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapsekit.llm.arrays import (
    group_sums,
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    find_indices,
    ranges,
    assign_hash_partitions,
)
from lapsekit.llm.texts import WHITESPACE_TRANSLATION, words

BAND_LIMITS = 1 << np.arange(40)
"""Maximum set size in each band. Two sets are compared in the band of the smaller one."""


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct shingle hashes, concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> list[bytes]:
        return [
            hashlib.sha256(self.hashes[start:end]).digest()[:16]
            for start, end in pairwise(lengths_to_offsets(self.sizes))
        ]


class Signatures(NamedTuple):
    """Signatures for each *member*, a (set, band) pair: one subset per segment and one deletion per shingle."""

    set_of_member: np.ndarray
    allowance: np.ndarray
    segments: np.ndarray
    subset_sizes: np.ndarray
    subsets: np.ndarray
    deletions: np.ndarray


class PostingListLengths(NamedTuple):
    """Corpus frequency of each signature as a subset and as a deletion. Unmatched signatures are omitted."""

    signatures: np.ndarray
    as_subset: np.ndarray
    as_deletion: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over shingles of ``shingle_words`` words, with an inclusive threshold of ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set of a text."""
        tokens = text.lower().split()
        return set(
            zip(
                *(
                    tokens[shift:]
                    for shift in range(min(self.shingle_words, len(tokens)))
                ),
                strict=False,
            )
        )

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashed_sets(self, texts: pa.Array) -> ShingleSets:
        tokens = words(texts, WHITESPACE_TRANSLATION)
        width = self.shingle_words
        starts = lengths_to_offsets(tokens.counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[ranges(starts[:-1], tokens.counts)] = tokens.hashes()
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift, factor in enumerate(mix64(np.arange(1, width + 1)) | np.uint64(1)):
            window_hashes += padded[shift : shift + len(window_hashes)] * factor
        counts = np.maximum(tokens.counts - width + 1, tokens.counts > 0)
        hashes = mix64(window_hashes[ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_distinct = hashes != np.roll(hashes, 1)
        is_distinct[offsets[:-1][counts > 0]] = True
        return ShingleSets(hashes[is_distinct], group_sums(is_distinct, counts))

    def _allowance(self, size: np.ndarray, max_match_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for similar sets of these sizes, plus one."""
        return (size + max_match_size) * (100 - self.percent) // (
            100 + self.percent
        ) + 1

    def signatures(self, sets: ShingleSets, shards: int) -> Signatures:
        """Compute signatures, each a shard ID followed by a 32-bit hash. Collisions can only add candidates."""
        max_band = np.searchsorted(BAND_LIMITS, sets.sizes)
        min_band = np.searchsorted(BAND_LIMITS, -(-sets.sizes * self.percent // 100))
        n_bands = (max_band - min_band + 1) * (sets.sizes > 0)
        set_ids = owners(n_bands)
        band = ranges(min_band, n_bands)
        size = sets.sizes[set_ids]
        limit = BAND_LIMITS[band]
        allowance = self._allowance(
            size, np.where(size <= limit, size * 100 // self.percent, limit)
        )
        n_segments = self._allowance(limit, limit * 100 // self.percent)

        hashes = sets.hashes[ranges(lengths_to_offsets(sets.sizes)[set_ids], size)]
        segment_ids = np.repeat(
            lengths_to_offsets(n_segments)[:-1], size
        ) + assign_hash_partitions(hashes, np.repeat(n_segments, size))
        subset_sizes = np.bincount(segment_ids, minlength=n_segments.sum())
        sums = group_sums(hashes, subset_sizes) + mix64(
            ranges((band + 1) << 40, n_segments)
        )

        def to_signatures(values: np.ndarray) -> np.ndarray:
            mixed = mix64(values)
            return (
                assign_hash_partitions(mixed, shards) << 32
                | mixed.view(np.int64) & 0xFFFFFFFF
            )

        return Signatures(
            set_ids,
            allowance,
            n_segments,
            subset_sizes,
            to_signatures(sums),
            to_signatures(sums[segment_ids] - hashes),
        )


def allocate_allowances(
    exact_costs: np.ndarray,
    neighbour_costs: np.ndarray,
    n_segments: np.ndarray,
    allowance: np.ndarray,
) -> np.ndarray:
    """Allocate each member's allowance to its segments, cheapest unit first.

    A segment receives its second unit only after its first.
    """
    costs = np.column_stack(
        [exact_costs, np.maximum(exact_costs, neighbour_costs)]
    ).ravel()
    cost_order = np.lexsort((costs, owners(2 * n_segments)))
    selected = cost_order[ranges(lengths_to_offsets(2 * n_segments)[:-1], allowance)]
    return np.bincount(selected // 2, minlength=len(exact_costs))


def plan_probes(
    signatures: Signatures, lengths: PostingListLengths, n_sets: int
) -> dict[str, pa.Array]:
    """Return each set's posting lists to probe (``probes``) and be indexed in (``entries``), and its ``centrality``.

    A signature's subset list has ID ``2 * signature`` and its deletion list has ID ``2 * signature + 1``. If a member
    can allocate its whole allowance to lists with no other members, it has no match in its band and gets no probes or
    entries.
    """
    subset_counts = np.append(lengths.as_subset, 0)
    deletion_counts = np.append(lengths.as_deletion, 0)
    subset_indices = find_indices(signatures.subsets, lengths.signatures)
    n_equal = np.maximum(subset_counts[subset_indices] - 1, 0)
    n_larger = deletion_counts[subset_indices]
    n_smaller = subset_counts[find_indices(signatures.deletions, lengths.signatures)]
    n_neighbours = n_larger + group_sums(n_smaller, signatures.subset_sizes)

    is_active_member = (
        group_sums((n_equal == 0) * (1 + (n_neighbours == 0)), signatures.segments)
        < signatures.allowance
    )
    is_active = np.repeat(is_active_member, signatures.segments)
    allocated = np.zeros(len(n_equal), np.int64)
    allocated[is_active] = allocate_allowances(
        n_equal[is_active],
        n_neighbours[is_active],
        signatures.segments[is_active_member],
        signatures.allowance[is_active_member],
    )

    subset_to_set = np.repeat(signatures.set_of_member, signatures.segments)
    matched = np.flatnonzero(n_smaller)
    deletion_to_subset = (
        np.searchsorted(lengths_to_offsets(signatures.subset_sizes), matched, "right")
        - 1
    )
    subsets = (subset_to_set, signatures.subsets)
    deletions = (subset_to_set[deletion_to_subset], signatures.deletions[matched])

    def group_by_set(
        *selections: tuple[tuple[np.ndarray, np.ndarray], int, np.ndarray]
    ) -> pa.Array:
        set_ids = np.concatenate([ids[mask] for (ids, _), _, mask in selections])
        list_ids = np.concatenate(
            [2 * keys[mask] + list_type for (_, keys), list_type, mask in selections]
        )
        return to_list_array(
            list_ids[np.argsort(set_ids, kind="stable")],
            np.bincount(set_ids, minlength=n_sets),
        )

    non_empty = signatures.subset_sizes > 0
    log_match_sums = np.bincount(subset_to_set, np.log1p(n_equal) * non_empty, n_sets)
    return {
        "probes": group_by_set(
            (subsets, 0, (allocated > 0) & (n_equal > 0)),
            (subsets, 1, (allocated > 1) & (n_larger > 0)),
            (deletions, 0, allocated[deletion_to_subset] > 1),
        ),
        "entries": group_by_set(
            (subsets, 0, is_active & (n_equal + n_larger > 0)),
            (deletions, 1, is_active[deletion_to_subset]),
        ),
        "centrality": pa.array(
            log_match_sums
            / np.maximum(np.bincount(subset_to_set, non_empty, n_sets), 1)
        ),
    }

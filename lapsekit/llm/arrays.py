"""NumPy helpers for ragged arrays: variable-length groups stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each group."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return sums


def sum_by_group_id(
    group_ids: np.ndarray, counts: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the integer sum of ``counts`` per group. ``group_ids`` does not need to be sorted."""
    return np.bincount(group_ids, counts, num_groups).astype(np.int64)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. Oversized elements get their own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of non-negative integer keys.

    When both fit in 63 bits, each key is packed with its index, because ``sort`` is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    is_new = np.diff(packed >> index_bits, prepend=-1) != 0
    inverse = np.empty(len(keys), np.int64)
    inverse[packed & (1 << index_bits) - 1] = np.cumsum(is_new) - 1
    return packed[is_new] >> index_bits, inverse


def find_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or ``len(value_set)`` if it is not found."""
    return (
        pc.index_in(pa.array(values), pa.array(value_set))
        .fill_null(len(value_set))
        .to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def assign_hash_partitions(
    hashes: np.ndarray, num_partitions: np.ndarray | int
) -> np.ndarray:
    """Map each 64-bit hash to a partition id in ``[0, num_partitions)``, preserving hash order."""
    return (
        ((hashes >> np.uint64(32)) * np.asarray(num_partitions, np.uint64))
        >> np.uint64(32)
    ).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and group lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

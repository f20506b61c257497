"""Batched shuffle for small, per-word values.

One Spark row per word would be many times larger than the corpus itself. Instead, each task pre-aggregates a *block*
of documents and emits all its values for one *shard* of the key space as a *bundle*: a single row of array columns.
Spark groups the bundles by ``target``. Shards respond in request order, so responses need no join keys.
Each key appears once per block regardless of its frequency, which avoids skew across shards.

Shard ids are non-negative and block ids are negative. Unused bundle columns are null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsekit.llm.arrays import group_sums, to_list_array, lengths_to_offsets
from lapsekit.llm.texts import (
    binary,
    slice_by_bytes,
    clean_text,
    estimate_text_bytes,
    to_utf8_buffer,
)

Values = np.ndarray | pa.Array
COUNT_TYPE = "count"
"""Element type for mostly small, non-negative integers. A bundle stores them as one varint-encoded binary value."""


def build_bundle_schema(**element_types: str) -> str:
    """Build the bundle DDL schema for the given element types. Lists are flattened, with a separate size column."""
    fields = ["target long", "sender long"]
    for name, dtype in element_types.items():
        fields.append(
            f"{name} {dtype}, {name}_size binary"
            if dtype.startswith("array")
            else f"{name} array<{dtype}>"
        )
    return ", ".join(fields).replace(f"array<{COUNT_TYPE}>", "binary")


def _encode_varints(counts: pa.ListArray) -> pa.Array:
    """Encode each list as LEB128 varints: low bits first, with a continuation bit on all but a value's last byte."""
    values = counts.values.to_numpy()
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return binary(data, offsets[counts.offsets.to_numpy()])


def _decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values


def build_bundles(sender: int, targets: np.ndarray, **columns: Values) -> pa.Table:
    """Build one bundle per distinct target, preserving the input order of its values."""
    order = _argsort_by_target(targets)
    targets = targets[order]
    group_starts = np.flatnonzero(
        np.concatenate([[True], targets[1:] != targets[:-1]])[: len(targets)]
    )
    counts = np.diff(group_starts, append=len(targets))
    bundles = {
        "target": targets[group_starts],
        "sender": np.full(len(group_starts), sender),
    }
    for name, column in columns.items():
        values = pa.array(column).take(order)
        if pa.types.is_list(values.type):
            sizes = values.value_lengths().to_numpy()
            bundles[f"{name}_size"] = to_list_array(sizes, counts)
            bundles[name] = to_list_array(values.flatten(), group_sums(sizes, counts))
        else:
            bundles[name] = to_list_array(values, counts)
    return pa.table(bundles)


def keep(owner_id: int, **columns: Values | list) -> pa.Table:
    """Build a self-addressed bundle that carries a block's or shard's state. Its columns may differ in length."""
    list_columns = {
        name: to_list_array(pa.array(column), np.array([len(column)]))
        for name, column in columns.items()
    }
    return pa.table({"target": [owner_id], "sender": [owner_id], **list_columns})


def _argsort_by_target(targets: np.ndarray) -> np.ndarray:
    """Return stable sort indices, downcasting where possible so NumPy can use its much faster radix sort."""
    can_downcast = len(targets) and targets.min() >= 0
    return np.argsort(
        targets.astype(np.min_scalar_type(targets.max())) if can_downcast else targets,
        kind="stable",
    )


class Inbox:
    """The bundles received by one target, ordered by sender."""

    def __init__(self, bundles: pa.Table):
        self._bundles = bundles
        self._order = pc.sort_indices(bundles["sender"])
        self.target: int = bundles["target"][0].as_py()

    def column(self, name: str) -> pa.Array:
        """Return a column's decoded values, concatenated across all bundles."""
        encoded = self._stored(name)
        values = (
            encoded.flatten()
            if pa.types.is_list(encoded.type)
            else pa.array(_decode_varints(to_utf8_buffer(encoded)[0]))
        )
        return (
            to_list_array(values, self[f"{name}_size"])
            if f"{name}_size" in self._bundles.column_names
            else values
        )

    def __getitem__(self, name: str) -> np.ndarray:
        return self.column(name).to_numpy(zero_copy_only=False)

    def senders(self, name: str) -> np.ndarray:
        """Return the sender id of each value in a column."""
        encoded = self._stored(
            f"{name}_size" if f"{name}_size" in self._bundles.column_names else name
        )
        if pa.types.is_list(encoded.type):
            counts = encoded.value_lengths().fill_null(0).to_numpy()
        else:
            data, offsets = to_utf8_buffer(encoded)
            counts = group_sums(data < 128, np.diff(offsets))
        return np.repeat(self._stored("sender").to_numpy(), counts)

    def answers(self, name: str, request_targets: np.ndarray) -> pa.Array:
        """Return the responses in the original request order, given the target of each request."""
        values = self.column(name)
        if len(values) != len(request_targets):
            raise RuntimeError(
                "answers are missing because the input changed while it was read; store it first"
            )
        inverse_order = np.empty(len(request_targets), np.int64)
        inverse_order[_argsort_by_target(request_targets)] = np.arange(
            len(request_targets)
        )
        return values.take(inverse_order)

    def _stored(self, name: str) -> pa.Array:
        return self._bundles[name].take(self._order).combine_chunks()


def _make_schema_aligner(schema: str) -> Callable[[Iterable[pa.Table]], pa.Table]:
    """Return a function that casts tables to ``schema`` and concatenates them, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def align_column(table: pa.Table, field: pa.Field) -> pa.Array:
        if field.name not in table.column_names:
            return pa.nulls(len(table), field.type)
        column = table[field.name].combine_chunks()
        needs_encoding = pa.types.is_list(column.type) and field.type == pa.binary()
        return (_encode_varints(column) if needs_encoding else column).cast(field.type)

    def align_table(table: pa.Table) -> pa.Table:
        return pa.table(
            [align_column(table, field) for field in arrow_schema], schema=arrow_schema
        )

    return lambda tables: pa.concat_tables(
        [*map(align_table, filter(len, tables))] or [arrow_schema.empty_table()]
    )


def apply_per_target(
    bundles: DataFrame, func: Callable[[Inbox], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Shuffle the bundles by target, and apply ``func`` to each target's inbox."""
    align_schema = _make_schema_aligner(schema)
    return bundles.groupBy("target").applyInArrow(
        lambda table: align_schema(func(Inbox(table))), schema
    )


def apply_per_bundle(
    bundles: DataFrame, func: Callable[[Inbox], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``func`` to each bundle without a shuffle."""
    align_schema = _make_schema_aligner(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from align_schema(
                    func(Inbox(pa.table(batch.slice(row_index, 1))))
                ).to_batches()

    return bundles.mapInArrow(process_partition, schema)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    remainder = None
    for batch in filter(len, batches):
        table = (
            pa.table(batch)
            if remainder is None
            else pa.concat_tables([remainder, pa.table(batch)])
        )
        *full_slices, last_slice = slice_by_bytes(table["text"], block_bytes)
        yield from (table[block_slice] for block_slice in full_slices)
        remainder = table[last_slice]
    if remainder is not None:
        yield remainder


def _compute_block_id(block_index: int, texts: pa.Array) -> int:
    """Hash the partition id, block index and content into a negative id that is stable across task retries."""
    digest = hashlib.sha256(f"{TaskContext.get().partitionId()} {block_index}".encode())
    for buffer in to_utf8_buffer(texts):
        digest.update(buffer)
    return -1 - (int.from_bytes(digest.digest()[:8]) >> 1)


def compute_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the shard count at one shard per ``shard_bytes`` of text, so shard size does not grow with the corpus."""
    return estimate_text_bytes(docs) // shard_bytes + 1


def scatter_gather(
    docs: DataFrame,
    request_fn: Callable[[int, pa.RecordBatch], Iterable[pa.Table]],
    response_fn: Callable[[Inbox], Iterable[pa.Table]],
    finalize_fn: Callable[[Inbox], Iterable[pa.Table]],
    schemas: tuple[str, str, str],
    block_bytes: int,
) -> DataFrame:
    """Run ``request_fn`` per block, ``response_fn`` per shard, then ``finalize_fn`` per block with its responses.

    ``schemas`` holds the three output schemas. Block state is shuffled only once, because both later steps reuse
    the same exchange. Partitions are sorted first so that a retried task produces the same blocks.
    """
    align_requests = _make_schema_aligner(schemas[0])
    align_result = _make_schema_aligner(schemas[2])

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_index, table in enumerate(_iter_blocks(batches, block_bytes)):
            block = pa.concat_batches(table.to_batches())
            yield from align_requests(
                request_fn(_compute_block_id(block_index, block["text"]), block)
            ).to_batches()

    def finalize_block(block_state: pa.Table, block_responses: pa.Table) -> pa.Table:
        inbox = Inbox(
            pa.concat_tables([block_state, block_responses], promote_options="default")
        )
        return align_result(finalize_fn(inbox) if inbox.target < 0 else ())

    sorted_docs = docs.withColumn("text", clean_text("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    requests = sorted_docs.mapInArrow(generate_requests, schemas[0])
    responses = apply_per_target(
        requests,
        lambda inbox: response_fn(inbox) if inbox.target >= 0 else (),
        schemas[1],
    )
    return (
        requests.groupBy("target")
        .cogroup(responses.groupBy("target"))
        .applyInArrow(finalize_block, schemas[2])
    )


def compress_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split integers into byte planes and zstd-compress each. The high bytes of small values compress very well."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return [
        pa.Codec("zstd", 3).compress(np.ascontiguousarray(plane), asbytes=True)
        for plane in planes
    ]


def decompress_byte_planes(planes: pa.Array, count: int) -> np.ndarray:
    """Decompress ``planes`` back into ``count`` unsigned integers."""
    values = np.empty((count, len(planes)), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = np.frombuffer(
            pa.decompress(plane.as_buffer(), count, "zstd"), np.uint8
        )
    return values.view(f"u{len(planes)}").ravel()

"""Compute values once per distinct word in a corpus and join them back to every occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsekit.llm.arrays import to_list_array, assign_hash_partitions, sum_by_group_id
from lapsekit.llm.bundles import (
    COUNT_TYPE,
    Inbox,
    build_bundles,
    build_bundle_schema,
    decompress_byte_planes,
    keep,
    scatter_gather,
    compress_byte_planes,
)
from lapsekit.llm.texts import (
    Spans,
    binary,
    slice_by_bytes,
    hash_strings,
    to_utf8_buffer,
)


class EncodedBlock(NamedTuple):
    """Dictionary-encoded documents: ``positions`` indexes the distinct-word ``table``; ``lengths`` holds word counts."""

    number: int
    doc_ids: pa.Array
    counted: np.ndarray
    lengths: np.ndarray
    positions: np.ndarray
    table: dict[str, pa.Array]


def _dictionary_encode(
    texts: pa.Array, cut: Callable[[pa.Array], Spans]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each occurrence, and the word count of each text."""
    strings, lengths = [], []
    for chunk in slice_by_bytes(texts):
        spans = cut(texts[chunk])
        strings.append(spans.strings())
        lengths.append(spans.counts)
    encoded = pa.concat_arrays(strings).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(lengths)


def map_distinct_words(
    docs: DataFrame,
    cut: Callable[[pa.Array], Spans],
    describe: Callable[[int, pa.Array, np.ndarray], dict[str, pa.Array]],
    columns: dict[str, str],
    assemble: Callable[[EncodedBlock], Iterable[pa.Table]],
    schema: str,
    shards: int,
    block_bytes: int,
) -> DataFrame:
    """Tokenize with ``cut``, pass each distinct word to ``describe`` exactly once, and build output with ``assemble``.

    ``docs`` has ``doc_id``, ``text`` and the boolean ``counted``. ``describe`` receives a shard id, its distinct words
    and their frequencies in the counted documents. It returns the columns declared in ``columns`` (name to type).
    """

    def build_requests(block_id: int, block: pa.RecordBatch) -> Iterator[pa.Table]:
        vocabulary, word_indices, lengths = _dictionary_encode(block["text"], cut)
        is_counted = np.repeat(block["counted"].to_numpy(zero_copy_only=False), lengths)
        shard_ids = assign_hash_partitions(hash_strings(vocabulary), shards).astype(
            np.int32
        )
        data, offsets = to_utf8_buffer(vocabulary)
        occurrences = np.bincount(word_indices[is_counted], minlength=len(vocabulary))
        yield build_bundles(
            block_id,
            shard_ids,
            spelling=to_list_array(data.view(np.int8), np.diff(offsets)),
            occurrences=occurrences,
        )
        yield keep(
            block_id,
            doc_id=block["doc_id"],
            counted=block["counted"],
            length=lengths,
            positions=compress_byte_planes(word_indices),
            homes=compress_byte_planes(shard_ids),
        )

    def build_responses(shard: Inbox) -> Iterator[pa.Table]:
        word_bytes = shard.column("spelling")
        encoded = binary(
            word_bytes.values.to_numpy(), word_bytes.offsets.to_numpy().astype(np.int64)
        ).dictionary_encode()
        occurrences = sum_by_group_id(
            encoded.indices.to_numpy(), shard["occurrences"], len(encoded.dictionary)
        )
        table = describe(shard.target, encoded.dictionary, occurrences)
        responses = {
            name: column.take(encoded.indices) for name, column in table.items()
        }
        yield build_bundles(shard.target, shard.senders("spelling"), **responses)

    def assemble_block(block: Inbox) -> Iterable[pa.Table]:
        lengths = block["length"]
        word_indices = decompress_byte_planes(
            block.column("positions"), lengths.sum()
        ).view(np.int32)
        shard_ids = decompress_byte_planes(
            block.column("homes"), word_indices.max(initial=-1) + 1
        )
        table = {name: block.answers(name, shard_ids) for name in columns}
        return assemble(
            EncodedBlock(
                block.target,
                block.column("doc_id"),
                block["counted"],
                lengths,
                word_indices,
                table,
            )
        )

    request_schema = build_bundle_schema(
        spelling="array<tinyint>",
        occurrences=COUNT_TYPE,
        doc_id=docs.schema["doc_id"].dataType.simpleString(),
        counted="boolean",
        length="long",
        positions="binary",
        homes="binary",
    )
    return scatter_gather(
        docs,
        build_requests,
        build_responses,
        assemble_block,
        (request_schema, build_bundle_schema(**columns), schema),
        block_bytes,
    )

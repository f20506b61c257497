"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

A chunk is a run of whitespace markers plus the following word. If no piece has a marker after a non-marker character,
no piece crosses a chunk boundary, so a text's ids are the concatenated ids of its chunks. Chunks are hash-partitioned
into shards, each distinct chunk in the corpus is tokenized once, and its ids are joined back by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lapsekit.llm.arrays import (
    group_sums,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
)
from lapsekit.llm.bundles import compute_shard_count
from lapsekit.llm.distinct_table import EncodedBlock, map_distinct_words
from lapsekit.llm.texts import SPACE, Spans, slice_by_bytes, to_utf8_buffer

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNKS_PER_BATCH = 1 << 18
SEGMENTED_BYTES = 1 << 17
# A serialized normalizer_spec with no character map, no dummy prefix and no trimming. Appending it to a model
# overrides these three settings, so that already normalized chunks are not normalized again.
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A SentencePiece model that is loaded on the driver and serialized with each task."""

    def __init__(self, path: str | Path | None = None):
        """Load the model from ``path``, which defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
        self.proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        pieces = map(self.whole.id_to_piece, range(self.whole.get_piece_size()))
        if cross_word_piece := next(
            (
                piece
                for piece in pieces
                if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            ),
            None,
        ):
            raise ValueError(
                f"the piece {cross_word_piece!r} crosses white space, so words cannot be segmented alone"
            )

    def __getstate__(self) -> dict:
        return {"proto": self.proto}

    @cached_property
    def whole(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def _verbatim(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto + IDENTITY_NORMALIZER_SPEC)

    def chunks(self, texts: pa.Array) -> Spans:
        """Apply the model's normalization, replace markers with spaces, and split before each run of spaces."""
        normalized = [
            self.whole.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_utf8_buffer(pa.array(normalized, pa.large_string()))
        is_space = data == SPACE
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            data,
            boundaries[:-1],
            boundaries[1:],
            np.diff(np.searchsorted(boundaries, offsets)),
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk as a list of token ids."""
        batches = (
            chunks[batch_slice].cast(pa.large_string()).to_pylist()
            for batch_slice in slice_by_bytes(chunks, SEGMENTED_BYTES)
        )
        ids = [
            pa.array(self._verbatim.encode(batch, num_threads=1), pa.list_(pa.int32()))
            for batch in batches
        ]
        return pa.concat_arrays(ids)

    def texts(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        decoded = (
            (
                self.whole.decode(row.values.to_numpy().tolist()) or ""
                if row.is_valid
                else None
            )
            for row in ids
        )
        return pa.array(decoded, pa.string(), size=len(ids))


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_start: bool = False,
    add_end: bool = True,
    with_decoded: bool = False,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id, ids`` for every row, identical to SentencePiece's encoding of the full text without sampling.

    A null text is treated as empty and gets only the requested BOS and EOS ids. Rows with a null or duplicate
    ``doc_id`` are encoded like any other. ``block_bytes`` limits how much text a task holds at once; a larger text
    gets its own block. ``with_decoded`` adds the decoded ``text`` column, so a round trip avoids the second Python
    worker that ``decode`` would need.
    """
    bos_id = model.whole.bos_id()
    eos_id = model.whole.eos_id()
    if add_start and bos_id < 0 or add_end and eos_id < 0:
        raise ValueError("the model lacks the start or end id that was asked for")

    def assemble_documents(block: EncodedBlock) -> Iterator[pa.Table]:
        offsets = lengths_to_offsets(block.lengths)
        for batch in slice_by_weight(block.lengths, CHUNKS_PER_BATCH):
            pieces = block.table["pieces"].take(
                block.positions[offsets[batch.start] : offsets[batch.stop]]
            )
            ids = pieces.flatten().to_numpy()
            lengths = group_sums(
                pieces.value_lengths().to_numpy(), block.lengths[batch]
            )
            if add_start:
                ids = np.insert(ids, lengths_to_offsets(lengths)[:-1], bos_id)
                lengths = lengths + 1
            if add_end:
                ids = np.insert(ids, lengths_to_offsets(lengths)[1:], eos_id)
                lengths = lengths + 1
            columns = {
                "doc_id": block.doc_ids[batch],
                "ids": to_list_array(ids, lengths),
            }
            yield pa.table(
                columns | {"text": model.texts(columns["ids"])}
                if with_decoded
                else columns
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return map_distinct_words(
        docs.select("doc_id", "text", F.lit(False).alias("counted")),
        cut=model.chunks,
        describe=lambda _shard, chunks, _occurrences: {"pieces": model.segment(chunks)},
        columns={
            "pieces": (
                "array<smallint>"
                if model.whole.get_piece_size() <= 1 << 15
                else "array<int>"
            )
        },
        assemble=assemble_documents,
        schema=f"{schema}, text string" if with_decoded else schema,
        shards=compute_shard_count(docs, block_bytes),
        block_bytes=block_bytes,
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. BOS and EOS ids produce no text; a null array decodes to null."""
    return F.arrow_udf(lambda column: model.texts(column), "string")(ids)

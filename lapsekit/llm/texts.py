"""Vectorized NumPy operations on batches of texts, and Spark column functions that apply them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lapsekit.llm.arrays import group_sums, mix64, ranges, slice_by_weight

BATCH_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 16
SPACE = 0x20
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps every separator to a space."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
"""Words are delimited by ASCII whitespace."""
PUNCTUATION_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
"""Words are runs of ASCII letters, digits and non-ASCII characters."""


class Spans(NamedTuple):
    """Sorted, non-overlapping spans of ``data``. ``counts`` holds the number of spans per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def strings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each span."""
        boundaries = np.zeros(2 * len(self.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        return binary(self.data, boundaries * self.data.itemsize).take(
            np.arange(1, len(boundaries), 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64)
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        block_indices = ranges(1, extra_blocks)
        offsets = np.repeat(self.starts[long_spans], extra_blocks) + 8 * block_indices
        block_sizes = np.minimum(
            np.repeat(self.ends[long_spans], extra_blocks) - offsets, 8
        )
        hashes[long_spans] += group_sums(
            mix64(
                (blocks[offsets] & LOW_BYTE_MASKS[block_sizes]) ^ mix64(block_indices)
            ),
            extra_blocks,
        )
        return hashes


def binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow array of the bytes between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the text offsets."""
    code_points = np.frombuffer(
        to_utf8_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, np.concatenate(
        [[0], np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = to_utf8_buffer(strings)
    return Spans(
        data, offsets[:-1], offsets[1:], np.ones(len(strings), np.int64)
    ).hashes()


def find_runs(data: np.ndarray, categories: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of the same category within each text, excluding category 0."""
    is_boundary = np.empty(len(categories) + 1, bool)
    np.not_equal(categories[1:], categories[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(categories[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return Spans(
        data,
        starts,
        boundaries[nonzero_runs + 1],
        np.diff(np.searchsorted(starts, offsets)),
    )


def words(texts: pa.Array, translation_table: bytes) -> Spans:
    """Split each text into words, lowercasing ASCII letters."""
    data, offsets = to_utf8_buffer(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    return find_runs(normalized, normalized != SPACE, offsets)


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = BATCH_BYTES
) -> Iterable[slice]:
    """Batch whole texts into consecutive slices of at most ``max_bytes``. A larger text gets its own slice."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES,
        max_bytes,
    )


def clean_text(text: Column | str) -> Column:
    """Prepare text for the kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def estimate_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, including a small per-row overhead."""
    return (
        df.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` on whole texts, about ``batch_bytes`` at a time to bound memory use.

    Additional string columns may follow the text. The kernel never receives nulls and must return one value of
    ``return_type`` per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[batch] for column in columns))
            for batch in slice_by_bytes(columns[0], batch_bytes)
        )
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    udf = F.arrow_udf(apply_in_batches, spark_type)
    return lambda *columns: udf(*map(clean_text, columns))


def select_document_results(docs: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id`` and flatten the ``result`` struct into top-level columns."""
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def redact_spans(texts: pa.Array, spans: Iterable[Iterable[tuple]]) -> pa.Array:
    """Replace each text's ``(kind, start, end, ...)`` spans with ``[KIND]``, returning null for texts without spans.

    Overlapping spans are merged into one marker.
    """

    def redact_text(text: str, text_spans: Iterable[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, *_ in sorted(text_spans, key=lambda span: span[1:3]):
            parts += (
                [text[cursor:start], f"[{kind.upper()}]"] if start >= cursor else []
            )
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    rows = zip(texts, spans, strict=True)
    return pa.array(
        [
            redact_text(text.as_py(), text_spans) if text_spans else None
            for text, text_spans in rows
        ],
        pa.string(),
    )

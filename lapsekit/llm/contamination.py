"""Detect benchmark contamination in a corpus using word-level Wu-Manber multi-pattern search.

The patterns are sliding word windows over the benchmark items. A cursor looks up the suffix block of its current window
in the shift table to see how far it can skip. When the shift is zero, the suffix and prefix hashes select candidate
patterns, which are verified word by word. The scan is vectorized over thousands of cursors with NumPy.

The corpus is only scanned, never shuffled. The benchmark is sent to the tasks in chunks sized by bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    ranges,
    records,
    slice_by_weight,
    assign_hash_partitions,
)
from lapsekit.llm.scratch import stored
from lapsekit.llm.texts import (
    PUNCTUATION_TRANSLATION,
    Spans,
    clean_text,
    select_document_results,
    estimate_text_bytes,
    make_text_udf,
    words,
)

WINDOW_WORDS = 10
BENCHMARK_CHUNK_BYTES = 4 << 20
WORDS_PER_CURSOR = 256
TESTS_PER_BATCH = 1 << 19


class _PatternIndex:
    """Search tables for the distinct patterns of one length, so short items do not reduce the shifts of longer ones."""

    def __init__(
        self,
        length: int,
        starts: np.ndarray,
        items: np.ndarray,
        hashes: np.ndarray,
        codes: np.ndarray,
    ):
        self.length = length
        self.block = min(3, (length + 1) // 2)
        window_codes = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
        _, first_indices, pattern_ids = np.unique(
            window_codes, axis=0, return_index=True, return_inverse=True
        )
        self.starts = starts[first_indices]
        self.items = items[np.argsort(pattern_ids.ravel(), kind="stable")]
        self.item_offsets = lengths_to_offsets(np.bincount(pattern_ids.ravel()))

        max_shift = length - self.block + 1
        self.shifts = np.full(
            8 * (len(starts) + length * len(np.unique(items))),
            max_shift,
            np.min_scalar_type(max_shift),
        )
        for shift in reversed(range(max_shift)):
            self.shifts[
                assign_hash_partitions(
                    self._suffix(hashes, self.starts - shift), len(self.shifts)
                )
            ] = shift
        buckets = self._bucket(hashes, self.starts)
        self.by_bucket = np.argsort(buckets)
        self.buckets = buckets[self.by_bucket]

    def _block(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, offset: mix64(acc) + hashes[starts + offset],
            range(1, self.block),
            hashes[starts],
        )

    def _suffix(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._block(hashes, starts + self.length - self.block)

    def _bucket(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return bucket keys with the suffix hash in the high 32 bits and the prefix hash in the low 32 bits."""
        return self._suffix(hashes, starts) << np.uint64(32) | self._block(
            hashes, starts
        ) >> np.uint64(32)

    def stops(self, hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the start positions of windows with a zero shift, given the ``word_counts`` of the texts."""
        window_counts = np.maximum(word_counts - self.length + 1, 0)
        text_starts = lengths_to_offsets(word_counts)[:-1]
        cursors_per_text = -(-window_counts // WORDS_PER_CURSOR)
        text_indices = owners(cursors_per_text)
        cursors = text_starts[text_indices] + WORDS_PER_CURSOR * ranges(
            0, cursors_per_text
        )
        limits = np.minimum(
            cursors + WORDS_PER_CURSOR, (text_starts + window_counts)[text_indices]
        )
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                assign_hash_partitions(self._suffix(hashes, cursors), len(self.shifts))
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_starts)

    def tests(
        self, hashes: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate matches, pairing each window start with every pattern in its bucket."""
        candidate_starts = self.stops(hashes, word_counts)
        buckets = self._bucket(hashes, candidate_starts)
        bucket_starts = np.searchsorted(self.buckets, buckets)
        sizes = np.searchsorted(self.buckets, buckets, "right") - bucket_starts
        for batch in slice_by_weight(sizes, TESTS_PER_BATCH):
            yield np.repeat(candidate_starts[batch], sizes[batch]), self.by_bucket[
                ranges(bucket_starts[batch], sizes[batch])
            ]


class BenchmarkSearcher:
    """A search index over the word windows of a set of benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        tokens = words(texts, PUNCTUATION_TRANSLATION)
        encoded = tokens.strings().dictionary_encode()
        hashes = tokens.hashes()
        offsets = lengths_to_offsets(tokens.counts)
        self.item_ids = item_ids
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        lengths = np.minimum(tokens.counts, window_words)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            window_counts = tokens.counts[items] - length + 1
            starts = ranges(offsets[items], window_counts)
            self.tables.append(
                _PatternIndex(
                    length, starts, np.repeat(items, window_counts), hashes, self.codes
                )
            )

    def _occurrences(
        self, tokens: Spans
    ) -> Iterator[tuple[_PatternIndex, np.ndarray, np.ndarray]]:
        hashes = tokens.hashes()
        token_strings = tokens.strings()
        for table in self.tables:
            for starts, patterns in table.tests(hashes, tokens.counts):
                for offset in range(table.length):
                    expected = self.vocabulary.take(
                        self.codes[table.starts[patterns] + offset]
                    )
                    is_match = pc.equal(
                        token_strings.take(starts + offset), expected
                    ).to_numpy(zero_copy_only=False)
                    starts = starts[is_match]
                    patterns = patterns[is_match]
                yield table, starts, patterns

    def search(self, texts: pa.Array) -> pa.StructArray:
        tokens = words(texts, PUNCTUATION_TRANSLATION)
        text_offsets = lengths_to_offsets(tokens.counts)
        word_to_text = owners(tokens.counts)
        is_hit = np.zeros(text_offsets[-1], bool)
        text_item_pairs = np.empty(0, np.int64)
        for table, starts, patterns in self._occurrences(tokens):
            for offset in range(table.length):
                is_hit[starts + offset] = True
            text_indices, patterns = np.divmod(
                np.unique(word_to_text[starts] << 32 | patterns), 1 << 32
            )
            counts = table.item_offsets[patterns + 1] - table.item_offsets[patterns]
            for batch in slice_by_weight(counts, TESTS_PER_BATCH):
                items = table.items[
                    ranges(table.item_offsets[patterns[batch]], counts[batch])
                ]
                text_item_pairs = np.union1d(
                    text_item_pairs,
                    np.repeat(text_indices[batch], counts[batch]) << 32 | items,
                )
        hits = np.flatnonzero(is_hit)
        text_indices, items = np.divmod(text_item_pairs, 1 << 32)
        return records(
            n_words=tokens.counts,
            hit_words=to_list_array(
                hits - text_offsets[word_to_text[hits]],
                np.bincount(word_to_text[hits], minlength=len(texts)),
            ),
            item_ids=to_list_array(
                self.item_ids.take(items),
                np.bincount(text_indices, minlength=len(texts)),
            ),
        )


def _build_search_columns(
    benchmark: DataFrame, window_words: int, part_bytes: int
) -> Iterator[Column]:
    """Yield one search expression over the ``text`` column per benchmark chunk of roughly ``part_bytes`` bytes."""
    if window_words < 1:
        raise ValueError("a window needs a word")
    items = benchmark.select("item_id", clean_text("text").alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    n_chunks = estimate_text_bytes(items) // part_bytes + 1
    for chunk_index in range(n_chunks):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_index
        ).toArrow()
        searcher = BenchmarkSearcher(
            table["item_id"].combine_chunks(),
            table["text"].combine_chunks(),
            window_words,
        )
        yield make_text_udf(
            searcher.search,
            f"n_words long, hit_words array<int>, item_ids array<{id_type}>",
        )("text")


def _run_searches(docs: DataFrame, searches: list[Column]) -> DataFrame:
    """Run one scan per search and merge by document. Duplicate rows share a result, so they are counted and restored."""
    scans = [
        docs.select(
            "doc_id", F.sha2(clean_text("text"), 256).alias("digest"), s.alias("found")
        )
        for s in searches
    ]
    grouped = reduce(DataFrame.union, scans).groupBy(
        "doc_id", "digest", "found.n_words"
    )
    agg_exprs = [
        F.flatten(F.collect_set(f"found.{name}")).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    aggregated = grouped.agg(
        *agg_exprs, (F.count("*") / len(searches)).cast("int").alias("copies")
    )
    return aggregated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, hit_words, item_ids`` per row, matched against a ``benchmark`` of ``item_id, text``.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. An item shorter than ``window_words`` is
    treated as a single window. ``hit_words`` holds the zero-based positions of the words in any matching window, and
    ``item_ids`` the distinct matching items; both are sorted. Null text in either input is treated as empty. Items with
    a null id contribute to ``hit_words`` only. Duplicate documents are preserved; benchmark items are deduplicated.
    """
    searches = list(_build_search_columns(benchmark, window_words, part_bytes))
    results = (
        select_document_results(docs, searches[0])
        if len(searches) == 1
        else _run_searches(docs, searches)
    )
    normalized_cols = [
        F.sort_array(F.array_distinct(F.array_compact(name))).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return results.select("doc_id", "n_words", *normalized_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns. Null and empty texts are kept."""
    for chunk_index, search in enumerate(
        _build_search_columns(benchmark, window_words, part_bytes)
    ):
        # Materialize the remaining rows so that no task holds the search tables of more than one chunk.
        docs = (stored(docs, "uncontaminated") if chunk_index else docs).filter(
            F.size(search["hit_words"]) == 0
        )
    return docs

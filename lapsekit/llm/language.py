"""Span-level language identification for mixed-language text.

A word is a run of letters in one script. The script restricts the candidate languages, which are scored with naive
Bayes over hashed character n-grams. Viterbi decoding then assigns a language to every word, with a penalty for each
language switch.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.arrays import (
    group_sums,
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    find_indices,
    ranges,
    records,
    assign_hash_partitions,
)
from lapsekit.llm.texts import (
    BATCH_BYTES,
    Spans,
    slice_by_bytes,
    clean_text,
    to_code_points,
    select_document_results,
    find_runs,
    make_text_udf,
)
from lapsekit.llm.viterbi import viterbi_decode_with_penalty

# Unicode blocks per script, as inclusive code point ranges. All other letters share one fallback script.
SCRIPTS = {
    "latin": (
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "gurmukhi": ((0x0A00, 0x0A7F),),
    "gujarati": ((0x0A80, 0x0AFF),),
    "oriya": ((0x0B00, 0x0B7F),),
    "tamil": ((0x0B80, 0x0BFF),),
    "telugu": ((0x0C00, 0x0C7F),),
    "kannada": ((0x0C80, 0x0CFF),),
    "malayalam": ((0x0D00, 0x0D7F),),
    "sinhala": ((0x0D80, 0x0DFF),),
    "thai": ((0x0E00, 0x0E7F),),
    "lao": ((0x0E80, 0x0EFF),),
    "tibetan": ((0x0F00, 0x0FFF),),
    "myanmar": ((0x1000, 0x109F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "ethiopic": ((0x1200, 0x139F),),
    "khmer": ((0x1780, 0x17FF),),
    "kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
N_SCRIPTS = len(SCRIPTS) + 2
UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = 4
LEVELS_PER_DOUBLING = 16
MODEL_WEIGHTS = 1 << 23
"""Maximum number of weights in a model. With many languages, each gets fewer hash buckets."""
WORD_EVIDENCE = 6.0
"""Maximum per-word penalty for a candidate language, so names and loanwords do not trigger a language switch."""
EXCLUDED_SCORE = -1000.0
RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<lang: string, start: int, end: int>>"
)


class _TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. ``kinds`` holds each word's dictionary id; later fields are indexed by that id."""

    spans: Spans
    text_offsets: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray

    def grams(self, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the n-gram hash buckets and counts of the distinct words, padded at both ends."""
        offsets = lengths_to_offsets(self.lengths + 2)
        padded = np.ones(offsets[-1] + NGRAM_ORDERS, np.uint64)
        padded[ranges(offsets[:-1] + 1, self.lengths)] = self.spans.data[
            ranges(self.starts, self.lengths)
        ]
        hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(NGRAM_ORDERS):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])
            counts = np.maximum(self.lengths + 2 - shift, 0)
            yield assign_hash_partitions(
                hashes[ranges(offsets[:-1], counts)], n_buckets
            ), counts


class _ScriptTable(NamedTuple):
    """Lookup tables by code point: the script id (0 unless a letter or a mark) and whether it is a letter."""

    scripts: np.ndarray
    is_letter: np.ndarray

    def words(self, texts: pa.Array) -> _TokenizedTexts:
        code_points, offsets = to_code_points(pc.utf8_lower(texts))
        spans = find_runs(code_points, self.scripts.take(code_points), offsets)
        encoded = spans.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        starts = spans.starts[representatives]
        lengths = (spans.ends - spans.starts)[representatives]
        letter_counts = group_sums(
            self.is_letter[code_points[ranges(starts, lengths)]], lengths
        )
        return _TokenizedTexts(
            spans,
            offsets,
            word_ids,
            starts,
            lengths,
            self.scripts[code_points[starts]],
            letter_counts,
        )


@cache
def _get_script_table() -> _ScriptTable:
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    scripts = np.ones(len(categories), np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), 2):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return _ScriptTable(scripts * np.isin(categories, ["L", "M"]), categories == "L")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier holding log probabilities by n-gram bucket and language, and the candidate languages per script."""

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray
    alphabet: _ScriptTable

    def _word_scores(self, words: _TokenizedTexts) -> np.ndarray:
        ngrams = words.grams(len(self.weights))
        scores = (
            sum(
                group_sums(self.weights.take(buckets, axis=0), counts)
                for buckets, counts in ngrams
            )
            / NGRAM_ORDERS
        )
        is_candidate = self.candidates[words.scripts]
        relative_scores = scores - np.where(
            is_candidate, scores, scores.min(initial=0)
        ).max(axis=1, keepdims=True)
        is_informative = is_candidate.any(axis=1) & (words.letters > 0)
        return (
            np.where(
                is_candidate,
                np.maximum(relative_scores, -WORD_EVIDENCE),
                EXCLUDED_SCORE,
            )
            * is_informative[:, None]
        )

    def _label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        words = self.alphabet.words(texts)
        n_languages = len(self.languages)
        text_indices = np.arange(len(texts))
        word_counts = words.spans.counts
        word_to_text = owners(words.spans.counts)
        word_scores = self._word_scores(words)
        labels = viterbi_decode_with_penalty(
            word_scores.take(words.kinds, axis=0), word_counts, switch_penalty
        )

        known_script_letters = (
            words.letters * self.candidates.any(axis=1)[words.scripts]
        )[words.kinds]
        letters_by_lang = np.bincount(
            word_to_text * n_languages + labels,
            known_script_letters,
            len(texts) * n_languages,
        ).reshape(len(texts), -1)
        main_lang = letters_by_lang.argmax(axis=1)
        letter_counts = group_sums(words.letters[words.kinds], word_counts)
        is_main_lang = labels == main_lang[word_to_text]
        log_scores = group_sums(
            word_scores.take(words.kinds[is_main_lang], axis=0),
            group_sums(is_main_lang, word_counts),
        )
        odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True), dtype=float)
        score = (
            letters_by_lang[text_indices, main_lang]
            / np.maximum(letter_counts, 1)
            * odds[text_indices, main_lang]
            / odds.sum(axis=1)
        )

        lang_names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        spans = find_runs(
            labels,
            (labels + 1) * (letter_counts[word_to_text] > 0),
            lengths_to_offsets(word_counts),
        )
        text_starts = words.text_offsets[word_to_text[spans.starts]]
        bounds = {
            "start": words.spans.starts[spans.starts] - text_starts,
            "end": words.spans.ends[spans.ends - 1] - text_starts,
        }
        return records(
            lang=lang_names.take(np.where(letter_counts > 0, main_lang, n_languages)),
            score=score,
            spans=to_list_array(
                records(lang=lang_names.take(labels[spans.starts]), **bounds),
                spans.counts,
            ),
        )

    def language_of(self, text: Column | str, switch_penalty: float = 12.0) -> Column:
        """Return a ``lang, score, spans`` struct column computed over the full text.

        ``spans`` are single-language segments, as end-exclusive code point offsets. ``lang`` is the language with the
        most letters, with ties broken by name. ``score`` is its fraction of the letters times its probability over
        those words; letters in scripts not seen in training lower the score. The result is ``und`` with score 0 if the
        text is null or has no letters, or if the model has no trained languages.
        """
        batch_bytes = min(2 * BATCH_BYTES, 16 * BATCH_BYTES // len(self.languages))
        return make_text_udf(
            lambda texts: self._label(texts, switch_penalty), RESULT_SCHEMA, batch_bytes
        )(text)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang, score, spans`` for every row, including duplicates; see ``language_of``."""
        return select_document_results(docs, self.language_of("text"))

    def keep_recognised(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose text contains letters and scores at least ``min_score``, preserving all columns.

        If the model has no trained languages, there is no basis for rejecting text, so all rows with letters are kept.
        """
        if not self.candidates.any() or min_score <= 0:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        return docs.filter(self.language_of("text")["score"] >= min_score)


def _sample_per_language(
    labelled: DataFrame, docs_per_language: int
) -> tuple[DataFrame, list[str]]:
    """Sample the rows with the smallest hashes per language. Return the sample and the sorted languages.

    Thresholds come from a log-scale histogram of the hashes, which avoids sorting each language's rows.
    """
    hash_bin = F.floor(
        F.log2(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + 1)
        * LEVELS_PER_DOUBLING
    )
    valid_docs = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    valid_docs = valid_docs.select(
        F.col("lang").cast("string"), "text", hash_bin.alias("level")
    )
    thresholds, cumulative_counts = {}, Counter()
    for lang, hash_bin, count in sorted(
        valid_docs.groupBy("lang", "level").count().collect()
    ):
        cumulative_counts[lang] += count
        if lang not in thresholds or cumulative_counts[lang] <= docs_per_language:
            thresholds[lang] = hash_bin
    if not thresholds:
        return valid_docs, [UNDETERMINED_LANGUAGE]
    threshold = F.create_map(
        *(F.lit(value) for entry in thresholds.items() for value in entry)
    )[F.col("lang")]
    return valid_docs.filter(F.col("level") <= threshold), sorted(thresholds)


def fit_language_identifier(
    labelled: DataFrame, docs_per_language: int = 1000, script_share: float = 0.02
) -> LanguageIdentifier:
    """Train on the full text of at most ``docs_per_language`` rows per ``lang``, sampled by hash.

    Rows with a null text or language are ignored. A language is a candidate for the scripts in which at least
    ``script_share`` of its letters are written.
    """
    sample, languages = _sample_per_language(labelled, docs_per_language)
    script_table = _get_script_table()
    n_languages = len(languages)
    n_buckets = min(1 << 18, MODEL_WEIGHTS // n_languages)
    n_cells = (n_buckets + N_SCRIPTS) * n_languages

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in (
            input_batch[chunk]
            for input_batch in batches
            for chunk in slice_by_bytes(input_batch["text"])
        ):
            lang_ids = find_indices(batch["lang"], languages)
            for lang_id in np.unique(lang_ids):
                words = script_table.words(batch["text"].filter(lang_ids == lang_id))
                lang_counts = counts[lang_id::n_languages]
                word_frequencies = np.bincount(words.kinds)
                np.add.at(
                    lang_counts[n_buckets:],
                    words.scripts,
                    word_frequencies * words.letters,
                )
                for buckets, ngrams_per_word in words.grams(n_buckets):
                    np.add.at(
                        lang_counts,
                        buckets,
                        np.repeat(word_frequencies, ngrams_per_word),
                    )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = sample.select("lang", clean_text("text").alias("text")).mapInArrow(
        count_features, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_cells)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    count_tables = np.split(counts.reshape(-1, n_languages), [n_buckets])
    ngram_probs, script_probs = (
        table / np.maximum(table.sum(axis=0), 1) for table in count_tables
    )
    # Smooth towards the mean of all languages to avoid favouring those with little training text.
    weights = np.log(
        0.99 * ngram_probs + 0.01 * ngram_probs.mean(axis=1, keepdims=True) + 1e-9
    ).astype(np.float32)
    return LanguageIdentifier(
        tuple(languages), weights, script_probs >= script_share, script_table
    )

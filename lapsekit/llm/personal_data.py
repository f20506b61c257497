"""Personal data (PII) detection using a conditional random field (CRF) over word shapes.

Each line is a sequence of tokens. A token's features come from its shape, such as ``Aa`` or ``999-9999``, and its cue
word category, if any. The CRF is trained on a small labelled table to predict BIO tags, so it detects entities that
fixed patterns miss: names, street addresses, local phone numbers and numbers with an invalid check digit.
Validated pattern matches from ``personal_patterns`` are always included in the results.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.arrays import lengths_to_offsets, owners, find_indices
from lapsekit.llm.crf import LinearChainCRF, TokenSequences, fit_crf
from lapsekit.llm.personal_patterns import find_pattern_spans
from lapsekit.llm.texts import (
    SPACE,
    Spans,
    clean_text,
    to_code_points,
    select_document_results,
    redact_spans,
    find_runs,
    make_text_udf,
)

# Words that often appear in or near personal data, by category. Their weights are learned during training.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle sr sra",
    "naming": "name dear sincerely regards signed attn",
    "street": "street avenue ave road rd lane boulevard blvd",
    "phone": "phone tel telephone call mobile fax",
    "identity": "ssn passport licence",
    "account": "card iban account visa mastercard",
    "reference": "order invoice isbn ticket serial build",
    "at": "at",
    "dot": "dot",
}
CUE_WORDS = {
    word.encode(): cue for cue, group in CUES.items() for word in group.split()
}
CONNECTORS = b"-._@/'"
MAX_SHAPE_LENGTH = 24
BATCH_BYTES = 1 << 20
NEWLINE, UPPER, LOWER = b"\nAa"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, learned: boolean>>"


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    if character.isspace():
        return " "
    return (
        "9" if character.isdecimal() else character if " " < character <= "~" else "~"
    )


@cache
def _build_character_classes() -> np.ndarray:
    return np.frombuffer(
        "".join(map(_classify_character, map(chr, range(sys.maxunicode + 1)))).encode(),
        np.uint8,
    )


def _extract_features(shape: str, cue: str | None) -> list[str]:
    n_digits = shape.count("9")
    features = (
        [f"shape={shape}", f"outline={re.sub('9+', '9', shape)}"]
        if len(shape) <= MAX_SHAPE_LENGTH
        else ["long"]
    )
    return (
        features
        + [f"digits={min(n_digits, 20)}"] * (n_digits > 0)
        + [f"cue={cue}"] * (cue is not None)
    )


class _Tokens(NamedTuple):
    spans: Spans
    text_offsets: np.ndarray
    lines: TokenSequences


def _tokenize(texts: pa.Array, class_lookup: np.ndarray) -> _Tokens:
    """Split texts into alphanumeric runs, which may contain single connectors, and runs of other symbols."""
    code_points, offsets = to_code_points(texts)
    classes = class_lookup.take(code_points)
    prev_classes = np.roll(classes, 1)
    next_classes = np.roll(classes, -1)
    non_empty = np.diff(offsets) > 0
    prev_classes[offsets[:-1][non_empty]] = next_classes[offsets[1:][non_empty] - 1] = (
        SPACE
    )

    def is_in(values: np.ndarray, allowed: bytes) -> np.ndarray:
        return np.logical_or.reduce([values == value for value in allowed])

    in_word = is_in(classes, b"9Aa") | is_in(classes, CONNECTORS) & is_in(
        prev_classes, b"9Aa"
    ) & is_in(next_classes, b"9Aa")
    spans = find_runs(code_points, (classes != SPACE).view(np.uint8) + in_word, offsets)

    # Build shapes by collapsing lowercase runs to their first character and uppercase runs to their first and last.
    is_repeat = (classes == prev_classes) & (
        (classes == LOWER) | (classes == UPPER) & (next_classes == UPPER)
    )
    shape_offsets = lengths_to_offsets(~is_repeat)
    shapes = Spans(
        classes[~is_repeat],
        shape_offsets[spans.starts],
        shape_offsets[spans.ends],
        spans.counts,
    ).strings()
    shapes = shapes.dictionary_encode()
    lowercased = np.frombuffer(
        np.minimum(code_points, 255).astype(np.uint8).tobytes().lower(), np.uint8
    )
    cue_ids = find_indices(
        spans._replace(data=lowercased).strings(),
        pa.array(list(CUE_WORDS), pa.large_binary()),
    )
    cue_names = [*CUE_WORDS.values(), None]
    shape_names = shapes.dictionary.to_pylist()
    token_types = pa.array(
        shapes.indices.to_numpy().astype(np.int64) * len(cue_names) + cue_ids
    ).dictionary_encode()
    id_pairs = (
        divmod(type_code, len(cue_names))
        for type_code in token_types.dictionary.to_pylist()
    )
    features = [
        _extract_features(shape_names[shape_id].decode(), cue_names[cue_id])
        for shape_id, cue_id in id_pairs
    ]

    line_offsets = np.unique(
        np.searchsorted(
            spans.starts,
            np.concatenate([offsets, np.flatnonzero(code_points == NEWLINE)]),
        )
    )
    return _Tokens(
        spans,
        offsets,
        TokenSequences(token_types.indices.to_numpy(), np.diff(line_offsets), features),
    )


@dataclass(frozen=True)
class PersonalDataTagger:
    """CRF tagger for personal data, using BIO tags.

    State 0 is outside any span; ``2 * k + 1`` begins a span of ``kinds[k]``, and ``2 * k + 2`` continues it.
    """

    kinds: tuple[str, ...]
    chain: LinearChainCRF
    class_of: np.ndarray

    def _learned_spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        tokens, offsets, lines = _tokenize(texts, self.class_of)
        states = self.chain.decode(lines)
        kind_ids = (states + 1) // 2
        is_boundary = np.append(
            (states % 2 == 1) | (kind_ids != np.roll(kind_ids, 1)), True
        )
        is_boundary[lengths_to_offsets(lines.lengths)] = True
        boundaries = np.flatnonzero(is_boundary)
        entity_indices = np.flatnonzero(kind_ids[boundaries[:-1]])
        spans_by_text = [[] for _ in range(len(texts))]
        token_to_text = owners(tokens.counts)
        for start_token, end_token in zip(
            boundaries[entity_indices], boundaries[entity_indices + 1], strict=True
        ):
            row = token_to_text[start_token]
            start = int(tokens.starts[start_token] - offsets[row])
            end = int(tokens.ends[end_token - 1] - offsets[row])
            spans_by_text[row].append(
                (self.kinds[kind_ids[start_token] - 1], start, end)
            )
        return spans_by_text

    def _spans(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        rows = []
        for text, should_scan, predicted_spans in zip(
            texts, may_match, self._learned_spans(texts), strict=True
        ):
            pattern_spans = find_pattern_spans(text.as_py()) if should_scan else []
            is_covered = np.zeros(
                max((end for _, _, end in pattern_spans), default=0), bool
            )
            for _, start, end in pattern_spans:
                is_covered[start:end] = True
            non_overlapping = sorted(
                span
                for span in predicted_spans
                if not is_covered[span[1] : span[2]].any()
            )
            rows.append(
                [(*span, False) for span in pattern_spans]
                + [(*span, True) for span in non_overlapping]
            )
        return rows

    def _find(self, texts: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
        return pa.array(self._spans(texts), pa.list_(pa.struct(fields)))

    def spans_of(self, text: Column | str) -> Column:
        """Return an array of ``kind, start, end, learned`` per text, with end-exclusive code point offsets.

        Validated pattern matches come first, in their original order, followed by the predicted spans that overlap
        none of them, sorted by kind and start. A null or empty text has no spans.
        """
        return make_text_udf(self._find, SPANS_SCHEMA, BATCH_BYTES)(text)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, spans`` for every input row, including duplicates."""
        return select_document_results(
            docs, F.struct(self.spans_of("text").alias("spans"))
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each detected span in ``text`` with ``[KIND]``, preserving all rows, columns and null texts."""
        redacted = make_text_udf(
            lambda texts: redact_spans(texts, self._spans(texts)), "string", BATCH_BYTES
        )("text")
        return docs.withColumn("text", F.coalesce(redacted, "text"))


def fit_tagger(labelled_df: DataFrame, max_rows: int = 5000) -> PersonalDataTagger:
    """Train a tagger on short examples with ``text`` and ``spans`` (an array of ``kind, start, end``) columns.

    At most ``max_rows`` rows are sampled by hash. A null ``spans`` value is treated as empty, and spans with a null
    field are ignored. If the training data has no spans, the tagger returns only validated pattern matches.
    """
    examples_df = labelled_df.select(clean_text("text").alias("text"), "spans")
    table = examples_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).toArrow()
    spans = [
        (row, span["kind"], span["start"], span["end"])
        for row, row_spans in enumerate(table["spans"].to_pylist())
        for span in row_spans or ()
        if span and None not in span.values()
    ]
    kinds = sorted({kind for _, kind, _, _ in spans})
    tokens, offsets, lines = _tokenize(
        table["text"].combine_chunks(), _build_character_classes()
    )
    states = np.zeros(len(tokens.starts), np.int64)
    for row, kind, start, end in spans:
        start_token, end_token = np.searchsorted(
            tokens.starts, np.clip(offsets[row] + [start, end], *offsets[row : row + 2])
        )
        states[start_token:end_token] = (
            2 * kinds.index(kind)
            + 1
            + (np.arange(start_token, end_token) > start_token)
        )
    return PersonalDataTagger(
        tuple(kinds),
        fit_crf(lines, states, 2 * len(kinds) + 1),
        _build_character_classes(),
    )

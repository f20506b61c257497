"""Detect license notices and SPDX tags with a single Aho-Corasick automaton, and parse the tags' expressions.

Matching runs on normalized words, so it ignores case, punctuation and line breaks within a notice. The corpus is
scanned once, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.arrays import lengths_to_offsets, records
from lapsekit.llm.license_expressions import evaluate, to_postfix
from lapsekit.llm.texts import (
    PUNCTUATION_TRANSLATION,
    SPACE,
    select_document_results,
    make_text_udf,
    to_utf8_buffer,
    words,
)


class LicenseNotice(NamedTuple):
    """A notice phrase's license label, and the confidence that a matching document is under that license."""

    label: str
    confidence: float


SPDX_TAG = "spdx license identifier"
# Common license notice phrases.
NOTICES = {
    "under the mit license": LicenseNotice("mit", 0.9),
    "mit licensed": LicenseNotice("mit", 0.7),
    "permission is hereby granted free of charge to any person obtaining a copy": LicenseNotice(
        "mit", 0.95
    ),
    "apache license version 2": LicenseNotice("apache-2", 0.9),
    "apache license 2 0": LicenseNotice("apache-2", 0.8),
    "apache org licenses license 2 0": LicenseNotice("apache-2", 0.9),
    "redistribution and use in source and binary forms": LicenseNotice("bsd", 0.95),
    "under the bsd license": LicenseNotice("bsd", 0.9),
    "permission to use copy modify and or distribute this software for any purpose": LicenseNotice(
        "isc", 0.95
    ),
    "boost software license": LicenseNotice("bsl-1.0", 0.8),
    "free and unencumbered software released into the public domain": LicenseNotice(
        "unlicense", 0.95
    ),
    "gnu general public license": LicenseNotice("gpl", 0.7),
    "gnu general public license version 2": LicenseNotice("gpl-2", 0.9),
    "gnu general public license version 3": LicenseNotice("gpl-3", 0.9),
    "gnu lesser general public license": LicenseNotice("lgpl", 0.8),
    "gnu affero general public license": LicenseNotice("agpl", 0.8),
    "mozilla public license": LicenseNotice("mpl", 0.8),
    "eclipse public license": LicenseNotice("epl", 0.8),
    "cc0 1 0": LicenseNotice("cc0-1.0", 0.8),
    "cc by 3 0": LicenseNotice("cc-by", 0.8),
    "cc by 4 0": LicenseNotice("cc-by", 0.8),
    "cc by sa": LicenseNotice("cc-by-sa", 0.8),
    "cc by nd": LicenseNotice("cc-by-nd", 0.8),
    "cc by nc": LicenseNotice("cc-by-nc", 0.8),
    "creative commons attribution sharealike": LicenseNotice("cc-by-sa", 0.9),
    "creative commons attribution noncommercial": LicenseNotice("cc-by-nc", 0.9),
    "all rights reserved": LicenseNotice("all-rights-reserved", 0.5),
}
# Labels and SPDX identifiers of licenses that require at most attribution.
PERMISSIVE_LICENSES = frozenset(
    "mit mit-0 apache-2 apache-2.0 bsd 0bsd bsd-2-clause bsd-3-clause isc zlib bsl-1.0 unlicense cc0-1.0 cc-by "
    "cc-by-3.0 cc-by-4.0".split()
)
UNKNOWN_NOTICE = LicenseNotice("unknown", 0.5)
TAG_SEPARATOR_PATTERN = re.compile(r"[ \t]*:?[ \t]*")
MATCH_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "expression": pa.string(),
        "labels": pa.list_(pa.string()),
        "confidence": pa.float64(),
        "permitted": pa.bool_(),
    }
)
RESULT_SCHEMA = (
    "n_words long, matches array<struct<word: long, phrase: string, expression: string, labels: array<string>, "
    "confidence: double, permitted: boolean>>"
)


class _LicenseMatcher:
    """Match license notices and SPDX tags. UTF-8 bytes are decoded as Latin-1 so string indices equal byte offsets."""

    def __init__(
        self, notices: Mapping[str, LicenseNotice], permitted: Collection[str]
    ):
        self.notices = dict(notices)
        self.permitted = frozenset(permitted)
        self.automaton = ahocorasick.Automaton()
        for phrase in (*notices, SPDX_TAG):
            pattern = b" ".join(
                [b"", *phrase.encode().translate(PUNCTUATION_TRANSLATION).split(), b""]
            ).decode("latin-1")
            if pattern.isspace():
                raise ValueError(f"the notice {phrase!r} has no words")
            self.automaton.add_word(
                pattern, (phrase, len(pattern), pattern.count(" ") - 1)
            )
        self.automaton.make_automaton()

    def _tag(self, text: str, start: int) -> tuple[str | None, list[str], float, bool]:
        start = TAG_SEPARATOR_PATTERN.match(text, start).end()
        try:
            postfix, end = to_postfix(text, start)
            terms = evaluate(postfix, self.permitted)
        except ValueError:
            return None, [UNKNOWN_NOTICE.label], UNKNOWN_NOTICE.confidence, False
        return text[start:end], terms.licenses, 1.0, terms.permitted

    def _phrases(
        self, data: np.ndarray, word_lengths: np.ndarray
    ) -> Iterator[tuple[str, int, int]]:
        """Search a batch's space-joined words, yielding each matched phrase with its first and last word index."""
        space_offsets = lengths_to_offsets(word_lengths + 1)
        batch_text = (
            np.insert(data[data != SPACE], lengths_to_offsets(word_lengths), SPACE)
            .tobytes()
            .decode("latin-1")
        )
        for end, (phrase, pattern_length, n_words) in self.automaton.iter(batch_text):
            first_word = int(np.searchsorted(space_offsets, end + 1 - pattern_length))
            yield phrase, first_word, first_word + n_words - 1

    def match(self, texts: pa.Array) -> pa.StructArray:
        word_spans, (data, offsets) = words(
            texts, PUNCTUATION_TRANSLATION
        ), to_utf8_buffer(texts)
        word_offsets = lengths_to_offsets(word_spans.counts)
        matches = [[] for _ in range(len(texts))]
        lowercase_cache = {}
        for phrase, first_word, last_word in self._phrases(
            word_spans.data, word_spans.ends - word_spans.starts
        ):
            row = np.searchsorted(word_offsets, first_word, "right") - 1
            if last_word >= word_offsets[row + 1]:
                continue
            if phrase == SPDX_TAG:
                if row not in lowercase_cache:
                    lowercase_cache = {
                        row: data[offsets[row] : offsets[row + 1]]
                        .tobytes()
                        .lower()
                        .decode("latin-1")
                    }
                match_fields = self._tag(
                    lowercase_cache[row], word_spans.ends[last_word] - offsets[row]
                )
            else:
                label, confidence = self.notices[phrase]
                match_fields = None, [label], confidence, label in self.permitted
            matches[row].append((first_word - word_offsets[row], phrase, *match_fields))
        return records(
            n_words=word_spans.counts, matches=pa.array(matches, pa.list_(MATCH_TYPE))
        )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, LicenseNotice] = NOTICES,
    permitted: Collection[str] = PERMISSIVE_LICENSES,
) -> DataFrame:
    """Return ``doc_id, n_words, matches, labels, score, permitted`` for every input row, including duplicates.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. ``matches`` lists every notice or SPDX
    tag, including overlapping matches, ordered by the zero-based index of its first ``word``. A tag whose expression
    cannot be parsed is labeled ``unknown``. ``labels`` is deduplicated and sorted, and ``score`` is the highest
    confidence. ``permitted`` is true if the allowlist of lowercase labels satisfies every match. Text with no matches,
    including null or empty text, gets no labels, a score of 0 and a null ``permitted``.
    """
    matches_df = select_document_results(
        docs,
        make_text_udf(_LicenseMatcher(notices, permitted).match, RESULT_SCHEMA)("text"),
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        F.sort_array("matches").alias("matches"),
        F.sort_array(F.array_distinct(F.flatten("matches.labels"))).alias("labels"),
        F.coalesce(F.array_max("matches.confidence"), F.lit(0.0)).alias("score"),
        F.array_min("matches.permitted").alias("permitted"),
    )

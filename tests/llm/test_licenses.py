import pyarrow.parquet as pq
import pytest

from lapsekit.llm import queries
from lapsekit.llm.license_expressions import evaluate, to_postfix
from lapsekit.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_tables,
    documents,
    split_on_non_alphanumeric,
)

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@pytest.mark.parametrize(
    ("expression", "licenses", "permitted"),
    [
        ("mit */ int x;", ["mit"], True),
        ("mit or gpl-2.0 and agpl", ["mit", "gpl-2.0", "agpl"], True),
        ("(mit or gpl-2.0) and agpl", ["mit", "gpl-2.0", "agpl"], False),
        ("agpl and gpl-2.0 or ((mit)).", ["agpl", "gpl-2.0", "mit"], True),
        ("mit and gpl-2.0+ with classpath", ["mit", "gpl-2.0"], True),
        ("gpl-2.0 with mit", ["gpl-2.0"], False),
        ("agpl\nor mit", ["agpl"], False),
    ],
)
def test_spdx_operator_precedence(expression, licenses, permitted):
    assert evaluate(to_postfix(expression)[0], {"mit", "gpl-2.0 with classpath"}) == (
        licenses,
        permitted,
    )


@pytest.mark.parametrize(
    "expression",
    ["", "mit or", "and mit", "(mit", "()", "(a or b) with c", "a with b with c"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(to_postfix(expression)[0], set())


def test_scan_combines_spdx_tags_and_license_notices(spark):
    texts = [
        "é /* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */",
        "SPDX-License-Identifier: MIT\nAll rights\nreserved.",
        "SPDX-License-Identifier: " + "(" * 50_000,
        "released under the",
        "MIT License",
    ]
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, texts).orderBy("doc_id").coalesce(1))
    )
    assert [(row["labels"], row["score"], row["permitted"]) for row in rows] == [
        (["gpl-2.0-only", "mit"], 1, True),
        (["all-rights-reserved", "mit"], 1, False),
        (["unknown"], 0.5, False),
        ([], 0, None),
        ([], 0, None),
    ]


def test_notice_detection_matches_brute_force(spark, tmp_path, data_root):
    texts = (
        pq.read_table(data_root / "sf0.001/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    texts += [
        "CC-BY-NC cc_by_nc",
        "xcc by nc, cc by ncé",
        "Under the MIT license; Apache License, Version 2.0",
    ]
    rows = collect_sorted_by_id(
        queries.license_labels(
            spark, write_tables(tmp_path, documents=documents(spark, texts))
        )
    )
    for text, row in zip(texts, rows, strict=True):
        tokens = split_on_non_alphanumeric(text)
        ngrams = [
            (start, " ".join(tokens[start : start + n]))
            for n in (3, 4)
            for start in range(len(tokens) - n + 1)
        ]
        matches = {
            start: BASE_LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in BASE_LICENSE_PHRASES
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert tuple(row.values())[1:6] == (
            len(tokens),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row["labels"].split(","))

"""All names, addresses and numbers in this module are synthetic test data."""

import re
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsekit.llm import queries
from lapsekit.llm.crf import TokenSequences, forward_backward, fit_crf
from lapsekit.llm.personal_data import fit_tagger
from lapsekit.llm.personal_patterns import KINDS, find_pattern_spans
from lapsekit.llm.starter_labels import generate_personal_data_examples
from lapsekit.llm.viterbi import TimeMajorLayout
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, sha256


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                n if pos % 2 == 0 else 2 * n - 9 * (n > 4)
                for pos, n in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_personal_data_examples(spark))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._-+ (é1", "@b.c", "1.2", ".256", ".007", "4111", "4111111111111111"]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_long_repetitive_input_is_scanned_in_linear_time():
    assert (
        find_pattern_spans(
            "a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1 " + "2" * 500_000
        )
        == []
    )


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    paths = list(product(range(3), repeat=6))
    path_edges = [[*pairwise(path[:2]), *pairwise(path[2:])] for path in paths]
    weights = np.exp(
        [
            scores[range(6), p].sum() + sum(transitions[e] for e in edges)
            for p, edges in zip(paths, path_edges)
        ]
    )
    log_partition, marginals, transition_counts = forward_backward(
        scores, transitions, TimeMajorLayout(np.array([2, 4]))
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals[3, 1] == pytest.approx(
        np.average([path[3] == 1 for path in paths], weights=weights)
    )
    assert transition_counts[0, 2] == pytest.approx(
        np.average([edges.count((0, 2)) for edges in path_edges], weights=weights)
    )


def test_fit_crf_raises_when_not_converged():
    with pytest.raises(RuntimeError, match="not converged"):
        fit_crf(
            TokenSequences(np.array([0, 1]), np.array([2]), [["a"], ["b"]]),
            np.array([0, 1]),
            2,
            max_steps=1,
        )


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = (
        generate_personal_data_examples(spark, 900, seed=1)
        .withColumn("found", tagger.spans_of("text"))
        .collect()
    )
    expected, predicted = (
        {(row.text, *span[:3]) for row in examples for span in row[name]}
        for name in ("spans", "found")
    )
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


def test_redacts_both_model_and_pattern_spans(spark, tagger):
    text = "🚀 Ask Dr. Mina Orlova at 12 Baker Street or (555) 010-9921.\nWrite to mina@10.0.0.1 from 10.0.0.2 in 1999."
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            tagger.redact(documents(spark, [text, None, ""]))
        )
    ] == [
        "🚀 Ask Dr. [PERSON] at [ADDRESS] or [TELEPHONE].\nWrite to [EMAIL] from [IP] in 1999.",
        None,
        "",
    ]


def test_finds_no_personal_data_in_edge_case_texts(spark, tagger):
    assert [
        row["spans"]
        for row in collect_sorted_by_id(tagger.find(documents(spark, EDGE_CASE_TEXTS)))
    ] == [[]] * len(EDGE_CASE_TEXTS)


def test_untrained_tagger_returns_only_pattern_spans(spark):
    untrained = fit_tagger(generate_personal_data_examples(spark, 0))
    (row,) = collect_sorted_by_id(
        untrained.find(documents(spark, ["Mr. Tano Belu, 1.2.3.4"], ids=[None]))
    )
    assert row == {
        "doc_id": None,
        "spans": [{"kind": "ip", "start": 15, "end": 22, "learned": False}],
    }


def test_sample_documents_keep_pattern_spans_and_clean_documents_have_none(
    spark, sample_dir
):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.personal_data_spans(spark, sample_dir)),
        strict=True,
    ):
        base_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            base_spans.count(kind) for kind in KINDS
        ]
        assert row["base_sha256"] == sha256(base_spans) and row["spans"].startswith(
            base_spans
        )
        assert row["spans"] == base_spans or re.search(r"\d{16}", text)

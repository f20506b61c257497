"""All credentials in this module are synthetic test data and grant no access."""

import re
from base64 import b64encode
from random import Random
from textwrap import fill

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassifier

from lapsekit.llm import queries
from lapsekit.llm.forest import export_forest
from lapsekit.llm.secret_candidates import candidates, extract_features
from lapsekit.llm.secret_scan import build_finding_features, fit_scanner
from lapsekit.llm.starter_labels import generate_labelled_findings
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, sha256

DIGEST = sha256("made up")[:40]
KEY_BODY = fill(b64encode(Random(0).randbytes(1210)).decode(), 64)


def make_pem_block(label: str, headers: str = "", checksum: str = "") -> str:
    return (
        f"-----BEGIN {label}-----\n{headers}{KEY_BODY}\n{checksum}-----END {label}-----"
    )


# Each case is a (prefix, kind, secret, suffix) tuple.
SECRET_FORMAT_CASES = {
    "key in JSON": (
        '{"private_key": "',
        "private_key",
        make_pem_block("PRIVATE KEY").replace("\n", r"\n"),
        r'\n"}',
    ),
    "assigned key": (
        "SIGNING_KEY=",
        "private_key",
        make_pem_block("EC PRIVATE KEY"),
        "\nDEBUG=0",
    ),
    "encrypted key": (
        "",
        "private_key",
        make_pem_block(
            "RSA PRIVATE KEY",
            f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{DIGEST[:32].upper()}\n\n",
        ),
        "",
    ),
    "OpenPGP key": (
        "",
        "private_key",
        make_pem_block("PGP PRIVATE KEY BLOCK", "Version: made up 1.0\n\n", "=q7Lx\n"),
        " end",
    ),
    "aligned": ("api_key      =\t", "assignment", DIGEST, ""),
    "arrow": ("'password' => '", "assignment", "x7Qp!2Lm9Zr4", "',"),
    "declared": ('password := "', "assignment", "x7Qp!2Lm9Zr4", '"'),
    "no user": ("redis://:", "url_password", "x7Qp2Lm9Zr4w", "@cache.invalid/0"),
}


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_scanner(generate_labelled_findings(spark))


def test_exported_forest_matches_mllib_predictions(spark):
    training_df = build_finding_features(generate_labelled_findings(spark, 200)).cache()
    model = RandomForestClassifier(numTrees=5, maxDepth=4).fit(training_df)
    features, expected = zip(
        *[
            (row.features.toArray(), row.probability[1])
            for row in model.transform(training_df).collect()
        ]
    )
    assert export_forest(spark, model).probabilities(
        np.array(features)
    ) == pytest.approx(expected)


def test_classifier_accuracy_on_held_out_findings(spark, scanner):
    findings = generate_labelled_findings(spark, 1000, seed=1).collect()
    probabilities = scanner.forest.probabilities(
        np.array([extract_features(*row[:4]) for row in findings])
    )
    assert np.mean((probabilities >= 0.5) == [row.is_secret for row in findings]) > 0.97


def test_redacts_secrets_and_preserves_false_positives(spark, scanner):
    benign_text = f'commit {DIGEST}\napi_key = "your_api_key_here"\npassword: xxxxxxxxxxxx\nUserServiceFactory2Impl_v3'
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{'Zm9v+k7QpL2x' * 6}\n-----END RSA PRIVATE KEY-----"
    docs = documents(spark, [benign_text, f'🚀 token = "{DIGEST}" and\n{key}\nend'])
    assert [row["text"] for row in collect_sorted_by_id(scanner.redact(docs))] == [
        benign_text,
        '🚀 token = "[ASSIGNMENT]" and\n[PRIVATE_KEY]\nend',
    ]
    assert [
        (row["n_candidates"], len(row["secrets"]))
        for row in collect_sorted_by_id(scanner.scan(docs))
    ] == [(4, 0), (2, 2)]


@pytest.mark.parametrize("form", SECRET_FORMAT_CASES)
def test_each_secret_format_yields_one_candidate(form):
    prefix, kind, secret, suffix = SECRET_FORMAT_CASES[form]
    assert [
        (candidate.kind, candidate.value)
        for candidate in candidates(prefix + secret + suffix)
    ] == [(kind, secret)]


def test_fully_redacts_secrets_in_table_without_path_column(spark, scanner):
    cases = SECRET_FORMAT_CASES.values()
    docs = documents(
        spark, [prefix + secret + suffix for prefix, _, secret, suffix in cases]
    ).select("doc_id", "text")
    expected = [
        f"{prefix}[{kind.upper()}]{suffix}" for prefix, kind, _, suffix in cases
    ]
    assert [
        row["text"] for row in collect_sorted_by_id(scanner.redact(docs))
    ] == expected


def test_truncated_key_match_excludes_trailing_text():
    truncated_key = make_pem_block("PRIVATE KEY")[:156]
    assert [
        candidate.value
        for candidate in candidates(f"{truncated_key}\nand so on, until the end")
    ] == [truncated_key]


def test_redact_leaves_edge_case_rows_unchanged(spark, scanner):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "twice", "twice"],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    assert collect_sorted_by_id(scanner.redact(docs)) == collect_sorted_by_id(docs)


def test_long_repetitive_input_is_scanned_in_linear_time():
    assert [
        candidate.kind
        for candidate in candidates(
            "key" * 100_000 + "\n" + "://a" * 100_000 + " " + "a1" * 100_000
        )
    ] == ["opaque"]


def test_fit_scanner_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="both secrets and false positives"):
        fit_scanner(generate_labelled_findings(spark, 20).filter("is_secret"))


def test_flags_exactly_the_sample_documents_with_credentials(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        len(re.findall(r'token = "\w{40}|AKIA\w{16}|ghp_\w{20}', text))
        for text in texts
    ]
    assert sum(expected) > 10
    assert [
        row["n_secrets"]
        for row in collect_sorted_by_id(queries.secret_findings(spark, sample_dir))
    ] == expected

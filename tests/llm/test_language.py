from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsekit.llm import queries
from lapsekit.llm.language import fit_language_identifier
from lapsekit.llm.viterbi import viterbi_decode, viterbi_decode_with_penalty
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_tables,
    documents,
    prose,
)

SYLLABLES = {
    "en": "th er an in on ble ing wh ou st",
    "fr": "eau oi é que ment è aux ç",
    "ru": "ст но ен то на ов",
}


@pytest.fixture(scope="module")
def identifier(spark):
    texts = [
        prose(seed, 300, syllables)
        for syllables in SYLLABLES.values()
        for seed in range(5)
    ]
    langs = [lang for lang in SYLLABLES for _ in range(5)]
    return fit_language_identifier(
        documents(spark, [*texts, None, "unlabelled"], langs=[*langs, "xx", None]), 3
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 0, 6, 1, 6, 2])
    emissions = rng.normal(size=(18, 3))
    random_transitions = rng.normal(size=(3, 3))
    penalty_transitions = (np.eye(3) - 1) * 0.7

    def brute_force_decode(transitions):
        def score_path(path, seq):
            return seq[range(len(path)), path].sum() + sum(
                transitions[step] for step in pairwise(path)
            )

        sequences = [seq for seq in np.split(emissions, np.cumsum(lengths)) if len(seq)]
        return [
            s
            for seq in sequences
            for s in max(
                product(range(3), repeat=len(seq)), key=lambda p: score_path(p, seq)
            )
        ]

    assert viterbi_decode(
        emissions, lengths, random_transitions
    ).tolist() == brute_force_decode(random_transitions)
    assert viterbi_decode_with_penalty(
        emissions, lengths, 0.7
    ).tolist() == brute_force_decode(penalty_transitions)


def test_spans_split_on_language_switch_but_not_on_loanword(spark, identifier):
    english, french, russian = (
        prose(9, n, syllables) for n, syllables in zip((60, 20, 1), SYLLABLES.values())
    )
    texts = [f"🚀 {english} {french} {russian}", f"{english} eauxément {english}"]
    mixed_row, loanword_row = collect_sorted_by_id(
        identifier.identify(documents(spark, texts).coalesce(1))
    )
    assert [
        (span["lang"], texts[0][span["start"] : span["end"]])
        for span in mixed_row["spans"]
    ] == [
        ("en", english),
        ("fr", french),
        ("ru", russian),
    ]
    assert (mixed_row["lang"], mixed_row["score"]) == (
        "en",
        pytest.approx(0.72, abs=0.08),
    )
    assert (loanword_row["spans"], loanword_row["score"]) == (
        [{"lang": "en", "start": 0, "end": len(texts[1])}],
        1,
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = collect_sorted_by_id(
        identifier.identify(documents(spark, [*EDGE_CASE_TEXTS, "한국어"]))
    )
    assert identifier.languages == tuple(SYLLABLES)
    for text, row in zip(EDGE_CASE_TEXTS, rows):
        assert row["lang"] in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= row["score"] <= 1
    assert (rows[-1]["lang"], rows[-1]["score"]) == ("en", 0)


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"] * 2, ids=[None, None])
    assert [
        (row["lang"], row["score"])
        for row in collect_sorted_by_id(fit_language_identifier(docs).identify(docs))
    ] == [("und", 0)] * 2


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mislabeled_docs = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    rows = collect_sorted_by_id(
        queries.document_languages(
            spark, write_tables(tmp_path, documents=mislabeled_docs)
        )
    )
    true_langs = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["lang"]
        .to_pylist()
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == lang
                for row, lang in zip(rows, true_langs, strict=True)
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert "xx" not in {row["lang_pred"] for row in rows}

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsekit.llm import queries
from lapsekit.llm.language_model import PitmanYorConfig, score_documents
from lapsekit.llm.seating import draw_tables, log_stirling, draw_table_rates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    split_on_whitespace,
)

SHORT_CHAIN_SAMPLER = PitmanYorConfig(burn_in=0, samples=2)


def unigram_results(texts, train_mask):
    tokens = [[*split_on_whitespace(text), ""] for text in texts]
    counts = Counter(
        token
        for doc, is_train in zip(tokens, train_mask, strict=True)
        if is_train
        for token in doc
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    scores = [
        pytest.approx(
            sum(math.log10((counts[token] + 0.1) / total) for token in doc), 1e-10
        )
        for doc in tokens
    ]
    return [
        (len(doc), sum(t in counts for t in doc), counts.total(), s)
        for doc, s in zip(tokens, scores, strict=True)
    ]


@pytest.mark.parametrize(
    ("customers", "rate"),
    [(2, 0.3), (7, 2), (512, 20), (513, 0.4), (900, 30), (900, 3000)],
)
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(0.8, customers)[customers] + table_counts * np.log(rate)
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    counts_and_rates = np.full(20_000, customers), np.full(20_000, rate)
    samples = draw_tables(
        *counts_and_rates, 0.8, log_stirling(0.8), np.random.default_rng(0)
    )
    assert (
        np.abs(
            np.cumsum(
                np.bincount(samples, minlength=customers + 1) / 20_000 - exact_pmf
            )
        ).max()
        < 0.03
    )


def test_gibbs_sampler_converges_to_chinese_restaurant_process():
    """Three customers share one dish; each new table draws that dish from the parent distribution."""
    discount = 0.6
    strength = 2.0
    parent_prob = 0.3
    rng = np.random.default_rng(0)
    new_table_weights = [
        (strength + discount * n_tables) * parent_prob for n_tables in (1, 2)
    ]
    weights = np.array(
        [
            (1 - discount) * (2 - discount),
            3 * (1 - discount) * new_table_weights[0],
            new_table_weights[0] * new_table_weights[1],
        ]
    )
    n_tables = np.ones(40_000, np.int64)
    for _ in range(12):
        rates = draw_table_rates(n_tables, discount, strength, rng) * parent_prob
        n_tables = draw_tables(
            np.full(len(n_tables), 3), rates, discount, log_stirling(discount), rng
        )
    assert np.bincount(n_tables)[1:] / len(n_tables) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


def test_next_token_probabilities_sum_to_one_across_shards(spark):
    """An unknown word resets the context, so comparing ``a w ?`` with ``? w ?`` isolates how ``a`` affects ``w``."""
    vocabulary = ["a", "b", "aa", "ab", "ba", "bb"]
    train_texts = [
        " ".join(word[:2] for word in prose(seed, 900, "a a b").split())
        for seed in range(8)
    ]
    probes = [
        "?",
        "? ?",
        "",
        *[f"{word} ?" for word in vocabulary],
        *[f"? {word} ?" for word in vocabulary],
    ]
    probes += [
        f"{first} {second} ?" for first in vocabulary for second in vocabulary
    ] + vocabulary
    rows = collect_sorted_by_id(
        score_documents(
            documents(spark, train_texts + probes),
            F.col("doc_id") < 8,
            SHORT_CHAIN_SAMPLER,
            0.1,
            6000,
        )
    )
    probs = {
        text: 10 ** row["score"] for text, row in zip(probes, rows[8:], strict=True)
    }

    # With x(w) = 1 / P(? | w), the sum-to-one constraints after each word v and at the start form a linear system.
    transitions = np.array(
        [
            [probs[f"{v} {w} ?"] / probs[f"{v} ?"] for w in vocabulary]
            for v in vocabulary
        ]
    )
    start_probs = np.array([probs[f"{word} ?"] for word in vocabulary])
    end_probs = np.array([probs[word] for word in vocabulary])
    visit_weights = np.linalg.solve(
        (np.eye(len(vocabulary)) - transitions).T, start_probs
    )
    in_vocab_mass = probs[""] + visit_weights @ (end_probs / start_probs)
    assert 0.2 < in_vocab_mass < 1
    end_after_unknown = (probs["?"] + visit_weights.sum()) / (1 - in_vocab_mass)
    inv_unknown_probs = np.linalg.solve(
        np.eye(len(vocabulary)) - transitions,
        1 + end_probs / start_probs * end_after_unknown,
    )
    probs_after_unknown = (
        np.array([probs[f"? {word} ?"] for word in vocabulary])
        / probs["?"]
        * inv_unknown_probs
    )
    assert probs_after_unknown.sum() + probs["? ?"] / probs[
        "?"
    ] + end_after_unknown == pytest.approx(1, abs=1e-3)


def test_edge_case_scores_are_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "one", "one two"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    docs = documents(spark, texts, ids)
    train_filter = F.col("doc_id") % 3 != 0
    rows = collect_sorted_by_id(
        score_documents(docs, train_filter, SHORT_CHAIN_SAMPLER, block_bytes=100_000)
    )
    expected = unigram_results(texts, [doc_id and doc_id % 3 for doc_id in ids])
    assert [
        (r["n_tokens"], r["n_known"], r["train_tokens"], r["unigram_score"])
        for r in rows
    ] == expected
    assert all(-math.inf < row["score"] < 0 and row["perplexity"] > 1 for row in rows)
    assert (
        collect_sorted_by_id(
            score_documents(
                docs.repartition(3),
                train_filter,
                SHORT_CHAIN_SAMPLER,
                block_bytes=100_000,
            )
        )
        == rows
    )


def test_scores_are_zero_without_training_rows(spark):
    rows = collect_sorted_by_id(
        score_documents(
            documents(spark, ["a b", None]), F.lit(False), SHORT_CHAIN_SAMPLER
        )
    )
    assert [(row["n_known"], row["unigram_score"], row["score"]) for row in rows] == [
        (0, 0, 0)
    ] * 2


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    train_mask = [
        zlib.crc32(str(doc_id).encode()) % 10 != 0
        for doc_id in table["doc_id"].to_pylist()
    ]
    rows = collect_sorted_by_id(queries.document_perplexity(spark, sample_dir))
    assert [not row["held_out"] for row in rows] == train_mask
    expected = unigram_results(table["text"].to_pylist(), train_mask)
    assert [
        (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"])
        for row in rows
    ] == expected
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0

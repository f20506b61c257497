from collections import Counter
from itertools import combinations, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lapsekit.llm import near_duplicates
from lapsekit.llm.components import find_connected_components
from lapsekit.llm.near_duplicates import find_duplicate_groups
from lapsekit.llm.pigeonhole import (
    PostingListLengths,
    JaccardSimilarity,
    allocate_allowances,
    plan_probes,
)
from lapsekit.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    split_on_whitespace,
)


def shingles(text, width=5):
    tokens = split_on_whitespace(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def meets_jaccard_threshold(left, right, percent=80):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def roots(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed, count):
    """Repeatedly copy and mutate texts so that many pairs lie near the similarity threshold and in different bands."""
    rng = Random(seed)
    texts = [prose(seed + size, size).split() for size in (5, 9, 12, 20, 36, 68, 130)]
    for i in range(count):
        tokens = list(rng.choice(texts))
        pos = rng.choice([0, len(tokens) - 1, rng.randrange(len(tokens))])
        tokens[pos : pos + rng.randint(0, 2)] = [
            f"new{i}x{n}" for n in range(rng.randint(0, 3))
        ]
        texts.append(tokens or ["left"])
    rng.shuffle(texts)
    return [" ".join(tokens) for tokens in texts]


def test_allowances_are_allocated_to_lowest_cost_segments():
    first_costs = np.array([0, 9, 1, 0, 5, 5])
    second_costs = np.array([0, 0, 7, 2, 5, 0])
    assert allocate_allowances(
        first_costs, second_costs, np.array([4, 2]), np.array([4, 1])
    ).tolist() == [2, 0, 1, 1, 1, 0]


@pytest.mark.parametrize(
    ("width", "percent"), [(5, 80), (1, 80), (3, 35), (2, 95), (5, 100)]
)
def test_probes_find_all_similar_pairs_in_both_directions(width, percent):
    similarity = JaccardSimilarity(width, percent)
    texts = generate_near_duplicates(percent, 400)
    signatures = similarity.signatures(
        similarity.hashed_sets(pa.array(texts)), shards=3
    )
    subsets = Counter(signatures.subsets)
    deletions = Counter(signatures.deletions)
    lengths = PostingListLengths(
        *np.array([(key, count, deletions[key]) for key, count in subsets.items()]).T
    )
    plans = plan_probes(signatures, lengths, len(texts))
    probes, entries = (
        [*map(set, plans[name].to_pylist())] for name in ("probes", "entries")
    )
    sets = [shingles(text, width) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in permutations(range(len(texts)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    assert similar_pairs and all(probes[a] & entries[b] for a, b in similar_pairs)


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    texts = [
        *generate_near_duplicates(1, 250),
        *EDGE_CASE_TEXTS,
        "one two  THREE",
        EDGE_CASE_TEXTS[15] + " more",
        "again " * 7,
    ]
    sets = [shingles(text) for text in texts]
    expected = roots(
        len(sets),
        [
            (a, b)
            for a, b in combinations(range(len(sets)), 2)
            if meets_jaccard_threshold(sets[a], sets[b])
        ],
    )
    docs = documents(
        spark, [*texts, texts[-1], texts[0]], [*range(len(texts)), len(texts) - 1, None]
    )
    rows = collect_sorted_by_id(find_duplicate_groups(docs, block_bytes=20_000))
    assert [row["component_id"] for row in rows] == [*expected, expected[-1], None]
    assert [row["n_shingles"] for row in rows] == [
        *map(len, [*sets, sets[-1], sets[0]])
    ]


def test_finds_edge_to_non_leader_after_smaller_component_outgrows_larger(spark):
    """Texts match if they start at most ten words apart. Posting lists are hand-built so 3 reaches 4 only in a list led by 5."""
    words = prose(8, 200).split()
    starts = [0, 10, 20, 30, 40, 50, 60]
    centralities = [9, 1, 8, 2, 1, 7, 1]
    probes = [[], [0, 12], [3, 21], [2, 34], [5, 43], [], [5]]
    entries = [[0], [21], [2, 12], [3, 43], [34], [5, 34], []]
    rows = [
        (doc_id, " ".join(words[start : start + 100]), 96, 96, 0, 96, *rest)
        for doc_id, (start, *rest) in enumerate(
            zip(starts, centralities, probes, entries, strict=True)
        )
    ]
    schema = "doc_id long, text string, n_shingles long, usual_overlap long, unusual_colours long, most_overlap long"
    nodes = create_local_dataframe(
        spark,
        rows,
        f"{schema}, centrality double, probes array<long>, entries array<long>",
    )
    assert sorted(
        near_duplicates._cluster_nodes(nodes, JaccardSimilarity()).collect()
    ) == [(doc_id, 0) for doc_id in range(7)]


def test_large_duplicate_cluster_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    base_words = prose(3, 140).split()
    original_verify = near_duplicates._verified
    compared_pairs = []

    def make_variant(seed):
        positions = Random(seed).sample(range(140), seed % 3)
        return " ".join(
            f"edit{seed}" if pos in positions else word
            for pos, word in enumerate(base_words)
        )

    def verify_spy(*args):
        compared_pairs.append(original_verify(*args))
        return compared_pairs[-1]

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    assert {
        row["component_id"]
        for row in collect_sorted_by_id(
            find_duplicate_groups(documents(spark, map(make_variant, range(1500))))
        )
    } == {0}
    assert sum(pairs.count() for pairs in compared_pairs) < 1500


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = Random(0).sample(range(120), 120)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *[(nodes[50], node) for node in nodes[51:]],
        (nodes[45], nodes[45]),
    ]
    components = find_connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), links_per_task=30
    )
    assert sorted(components.collect()) == [
        (node, root) for node, root in enumerate(roots(120, edges)) if root != node
    ]

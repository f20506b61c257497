"""Test reports and training tables on edge cases that the sample data does not cover."""

from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

from lapsekit.operators import queries
from lapsekit.operators.labels import LABEL_COLUMNS
from lapsekit.operators.summary import as_summary
from lapsekit.reports.feature_profile import churn_action_sets
from tests.logs import SMALL_SPEC, event_frame, collect_sorted_rows


def test_labels_include_orders_with_null_or_unknown_priority(spark, odd_dir):
    matrix = queries.feature_matrix_orders(spark, odd_dir)
    assert collect_sorted_rows(matrix.select(*LABEL_COLUMNS)) == collect_sorted_rows(
        queries.churn_labels_orders(spark, odd_dir)
    )
    assert not matrix.filter("other_count_0 > 0").isEmpty()


def test_frequent_itemsets_for_24_actions_match_brute_force(spark):
    actions = [f"a{i:02}" for i in range(24)]
    baskets = [sorted(Random(user).sample(actions, 3)) for user in range(150)] + [
        actions[-4:]
    ] * 9
    events = [
        (user, action, "2014-02-20")
        for user, basket in enumerate([*baskets, actions])
        for action in basket
    ]
    events += [(user, "a00", "2014-03-02") for user in range(len(baskets) + 1)]
    spec = replace(
        SMALL_SPEC, actions=tuple(actions), activity_actions=("a00",), mean_actions=None
    )

    counts = Counter(
        ",".join(itemset)
        for basket in baskets
        for n in range(1, 5)
        for itemset in combinations(basket, n)
    )
    expected = sorted(
        (itemset, n + 1)
        for itemset, n in counts.items()
        if (n + 1) * 100 >= 2 * (len(baskets) + 1)
    )
    actual = churn_action_sets(
        as_summary(event_frame(spark, events)), spec, min_percent=2
    )
    assert collect_sorted_rows(actual, "actions", "n_anchors") == expected

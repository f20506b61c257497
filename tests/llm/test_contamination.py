import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsekit.llm.contamination import (
    BenchmarkSearcher,
    drop_contaminated,
    find_contamination,
)
from lapsekit.llm.texts import PUNCTUATION_TRANSLATION, words
from lapsekit.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split_on_non_alphanumeric,
    prose,
)

PASSAGE = prose(5, 30)
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (10, PASSAGE),
    (9, PASSAGE[40:]),
    (2, "One, two!"),
    (3, None),
    (4, "..."),
    (None, "twice over"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{prose(6, 250)} {PASSAGE.upper().replace(' ', ', ')}",
    " ".join(PASSAGE.split()[:9]),
]


def brute_force_contamination(text, items, ngram_size):
    tokens = split_on_non_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, split_on_non_alphanumeric(item_text)) for item_id, item_text in items
    ):
        size = min(ngram_size, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + size])
            for start in range(len(item_tokens) - size + 1)
            if size
        }
        for start in range(len(tokens) - size + 1):
            if tuple(tokens[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return {
        "n_words": len(tokens),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(matched_ids - {None}),
    }


short_text_lists = st.lists(
    st.lists(st.sampled_from(["a", "B", "é", "-"]), max_size=14).map(" ".join),
    min_size=1,
    max_size=5,
)


@settings(max_examples=300, deadline=None)
@given(short_text_lists, short_text_lists, st.integers(1, 7))
def test_search_matches_brute_force(texts, items, ngram_size):
    searcher = BenchmarkSearcher(
        pa.array(range(len(items))), pa.array(items), ngram_size
    )
    assert searcher.search(pa.array(texts)).to_pylist() == [
        brute_force_contamination(t, enumerate(items), ngram_size) for t in texts
    ]


def test_shift_table_skips_most_positions():
    (shift_table,) = BenchmarkSearcher(pa.array([1]), pa.array([PASSAGE]), 10).tables
    tokens = words(pa.array([prose(7, 10_000)]), PUNCTUATION_TRANSLATION)
    assert len(shift_table.stops(tokens.hashes(), tokens.counts)) < 200


@pytest.mark.parametrize("part_bytes", [1 << 20, 200], ids=["one part", "three parts"])
def test_handles_edge_case_documents_and_benchmark_items(spark, part_bytes):
    benchmark = create_local_dataframe(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    )
    texts = [*TEXTS, "one two", "one two", "one two"]
    ids = [*range(len(TEXTS)), 99, 99, None]
    docs = documents(spark, texts, ids)
    expected = [
        {"doc_id": doc_id, **brute_force_contamination(text, BENCHMARK_ITEMS, 10)}
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert (
        collect_sorted_by_id(find_contamination(docs, benchmark, part_bytes=part_bytes))
        == expected
    )
    clean_rows = [
        row
        for row, result in zip(collect_sorted_by_id(docs), expected, strict=True)
        if not result["hit_words"]
    ]
    assert (
        collect_sorted_by_id(drop_contaminated(docs, benchmark, part_bytes=part_bytes))
        == clean_rows
    )


def test_empty_benchmark_drops_no_documents(spark):
    benchmark = create_local_dataframe(spark, [], "item_id long, text string")
    assert drop_contaminated(documents(spark, TEXTS), benchmark).count() == len(TEXTS)

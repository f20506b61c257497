"""Test the built-in corpus queries and pipeline stages against reference SQL and on empty or all-null tables."""

import inspect

import pytest

import corpus_pipeline
from lapsekit.llm import queries
from lapsekit.llm.definitions import load_corpus_sql
from lapsekit.llm.scratch import SHUFFLE_CLEANUP_KEY, stored
from lapsekit.session import create_local_dataframe
from tests.comparison import assert_same_rows, running
from tests.llm.corpus import (
    collect_sorted_by_id,
    write_tables,
    documents,
    prose,
    sha256,
)

FUNCTIONS = dict(inspect.getmembers(queries, inspect.isfunction))
QUERIES = [
    query
    for name, query in FUNCTIONS.items()
    if query.__module__ == queries.__name__ and name[0] != "_"
]
QUERIES_WITH_SQL_REFERENCE = [
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.nearest_vectors,
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL_REFERENCE, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, sample_dir, sample_db, query):
    assert_same_rows(
        query(spark, sample_dir).toArrow(),
        sample_db.sql(load_corpus_sql(query.__name__)).to_arrow_table(),
    )


@pytest.mark.parametrize("n_rows", [0, 2], ids=["empty", "all null"])
def test_handles_empty_and_all_null_tables(spark, tmp_path, n_rows):
    data_dir = write_tables(
        tmp_path,
        documents=documents(spark, [None] * n_rows, [None] * n_rows),
        benchmark=create_local_dataframe(
            spark, [(None, None)] * n_rows, "item_id long, text string"
        ),
        embeddings=create_local_dataframe(
            spark, [(None, None)] * n_rows, "vec_id long, embedding array<float>"
        ),
    )
    with running(
        spark, dict.fromkeys([corpus_pipeline.run, *QUERIES], data_dir)
    ) as futures:
        row_counts = {query: len(future.result()) for query, future in futures.items()}
    assert row_counts == dict.fromkeys(QUERIES, n_rows) | {
        queries.nearest_vectors: 0,
        corpus_pipeline.run: 0,
    }
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, [prose(1, 50), "한국어", None, "", "1234 !!!"])
    assert (
        collect_sorted_by_id(corpus_pipeline.keep_known_languages(spark, docs, ""))
        == collect_sorted_by_id(docs)[:2]
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_text = prose(1, 200)
    long_text = prose(2, 30_000)
    benchmark_text = prose(3, 20)
    # The credential is synthetic test data.
    text_with_secret = (
        f'{prose(4, 80)} token = "{sha256("made up")[:40]}" {prose(5, 9)}'
    )
    texts = [
        clean_text,
        clean_text,
        clean_text.upper(),
        f"{clean_text} more",
        None,
        "1234",
        "한국어",
        f"{prose(6, 50)} {benchmark_text}",
        text_with_secret,
        long_text,
    ]
    docs = documents(spark, texts, [0, 0, *range(2, 10)], ["en"] * 9)
    data_dir = write_tables(
        tmp_path,
        benchmark=create_local_dataframe(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    )

    schema, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = stored(stage(spark, docs, data_dir), name)
        ids_by_stage.append([row["doc_id"] for row in collect_sorted_by_id(docs)])
    assert ids_by_stage == [
        [0, 0, 2, 3, 7, 8, 9],
        [0, 7, 8, 9],
        [0, 8, 9],
        [0, 8, 9],
        [0, 8, 9],
    ]
    assert [row["text"] for row in collect_sorted_by_id(docs)] == [
        clean_text,
        text_with_secret.replace(sha256("made up")[:40], "[ASSIGNMENT]"),
        long_text,
    ]

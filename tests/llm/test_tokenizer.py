import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsekit.llm import queries
from lapsekit.llm.tokenizer import PieceModel, decode, encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    sha256,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel()


def test_sample_document_round_trip_matches_sentencepiece(spark, data_root, model):
    texts = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [model.whole.encode(text, add_eos=True) for text in texts]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(
            queries.piece_round_trip(spark, f"{data_root}/sf0.001")
        )
    ] == [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(model.whole.decode(ids)))
        for ids in expected
    ]


def test_encodes_edge_case_and_duplicate_rows_across_blocks_and_shards(spark, model):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    docs = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 99, 99, None])
    rows = collect_sorted_by_id(
        encode(docs, model, add_start=True, block_bytes=9000).withColumn(
            "text", decode("ids", model)
        )
    )
    assert [row["ids"] for row in rows] == [
        model.whole.encode(t or "", add_bos=True, add_eos=True) for t in texts
    ]
    assert [row["text"] for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.sampled_from(" ▁\n\tthe1.é語") | st.characters(codec="utf-8"), min_size=1
    )
)
def test_chunked_encoding_matches_full_text_encoding(model, text):
    assert model.segment(
        model.chunks(pa.array([text])).strings()
    ).flatten().to_pylist() == model.whole.encode(text)


def test_each_distinct_chunk_is_segmented_once(spark):
    segmented_count = spark.sparkContext.accumulator(0)

    class CountingPieceModel(PieceModel):
        def segment(self, chunks):
            segmented_count.add(len(chunks))
            return super().segment(chunks)

    texts = [prose(seed, 200) for seed in range(20)]
    encode(documents(spark, texts), CountingPieceModel(), block_bytes=3000).collect()
    assert segmented_count.value == len(
        {word for text in texts for word in text.split()}
    )


def test_rejects_model_with_pieces_spanning_whitespace(tmp_path, model):
    piece = "of▁the".encode()
    (tmp_path / "crossing.model").write_bytes(
        model.proto + bytes([10, len(piece) + 2, 10, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="crosses white space"):
        PieceModel(tmp_path / "crossing.model")


def test_null_and_empty_ids_decode_to_null_and_empty_text(spark, model):
    ids = spark.sql(
        "SELECT explode(array(CAST(NULL AS ARRAY<INT>), array(), array(2))) AS ids"
    )
    assert [text for (text,) in ids.select(decode("ids", model)).collect()] == [
        None,
        "",
        "",
    ]

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsekit.llm import queries
from lapsekit.llm.sharding import UNASSIGNED, SlotMap, rebalance_slots
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


def test_sample_documents_fill_forty_balanced_shards_with_contiguous_slots(
    spark, sample_dir
):
    assignments = (
        queries.balanced_shards(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert list(assignments["size"]) == [len(text.encode()) + 16 for text in texts]
    assert list(assignments.text_crc32) == [zlib.crc32(text.encode()) for text in texts]
    loads = assignments.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(40)) and loads.max() < 1.01 * loads.min()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


@pytest.mark.parametrize(("shards", "share"), [(41, 1 / 41), (39, 1 / 40), (40, 0)])
def test_rebalance_data_movement_is_near_minimal(shards, share):
    sizes = np.random.default_rng(0).gamma(8, 1000, 8192).astype(np.int64)
    before = rebalance_slots(np.full(len(sizes), UNASSIGNED), sizes, 40)
    after = rebalance_slots(before, sizes, shards)
    loads = np.bincount(after, sizes)
    assert (
        len(loads) == shards
        and loads.max() < 1.01 * loads.mean()
        and loads.min() > 0.95 * loads.mean()
    )
    assert sizes[after != before].sum() <= (share + 0.002) * sizes.sum()


def test_all_slot_map_versions_remain_usable(spark, tmp_path):
    docs = documents(spark, ["a copy"] * 300 + ["other"] * 600)
    slot_map = SlotMap(spark, str(tmp_path), 128)
    assert slot_map.rebalance(docs, 3) == 1
    (tmp_path / "version=2").mkdir()
    assert (slot_map.rebalance(docs, 4), slot_map.versions()) == (3, [1, 3])

    old_rows, new_rows = (
        collect_sorted_by_id(slot_map.assign(docs, F.col("text"), version))
        for version in (1, None)
    )
    moved_slots = {
        a["virtual_slot"]
        for a, b in zip(old_rows, new_rows, strict=True)
        if a["shard"] != b["shard"]
    }
    assert {
        (row.virtual_slot, row.shard) for row in slot_map.moves(1, 3).collect()
    } == {(slot, 3) for slot in moved_slots}
    assert {row["shard"] for row in new_rows if row["payload"] == "a copy"} == {
        0,
        1,
        2,
        3,
    }
    with pytest.raises(ValueError, match="128 slots"):
        SlotMap(spark, str(tmp_path), 64).owners()


def test_writes_all_edge_case_and_duplicate_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    docs = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 99, 99, None])
    slot_map = SlotMap(spark, f"{tmp_path}/map")
    slot_map.rebalance(docs, 3)
    slot_map.write_shards(docs, f"{tmp_path}/shards")
    rows = collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/shards"))
    assert [row["text"] for row in rows] == texts
    assert len({(row["shard"], row["position"]) for row in rows}) == len(texts)


def test_skewed_id_assignment_is_balanced_and_independent_of_row_order(spark, tmp_path):
    docs = documents(
        spark,
        [f"text {n:04}" for n in range(1200)],
        [None] * 400 + [7] * 400 + list(range(400)),
    )
    slot_map = SlotMap(spark, str(tmp_path), 128)
    slot_map.rebalance(docs, 8)
    assignments, reordered_assignments = (
        slot_map.assign(df, F.col("text")).toArrow().sort_by("payload")
        for df in (docs, docs.sort(F.desc("text")))
    )
    loads = np.bincount(assignments["shard"], assignments["size"])
    assert loads.max() < 1.05 * loads.mean()
    assert assignments.to_pylist() == reordered_assignments.to_pylist()

"""Size-balanced sharding using a fixed number of virtual slots.

A record's slot is a hash of its id and text, independent of the number of shards. Spark sums the bytes per slot, and a
small versioned map assigns each slot to a shard. Rebalancing starts from the latest version, so only records in
reassigned slots move. Frequent texts and frequent or null ids do not cause skew; only rows with both the same id and
the same text must share a slot.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.llm.arrays import lengths_to_offsets, sum_by_group_id
from lapsekit.llm.scratch import stored

DEFAULT_SLOTS = 8192
RECORD_OVERHEAD = 16
UNASSIGNED = -1


def _record_hash() -> Column:
    """Hash the id and text. The id is cast to string so that widening its integer type does not move any records."""
    return F.xxhash64(F.col("doc_id").cast("string"), "text")


def virtual_slot(num_slots: int) -> Column:
    """Return the virtual slot that a row hashes to."""
    return F.pmod(_record_hash(), F.lit(num_slots)).cast("int")


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus the per-record overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def _compute_slot_totals(
    records: DataFrame, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total bytes and row count of each slot."""
    totals = (
        records.groupBy("virtual_slot")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .toArrow()
    )
    sizes, row_counts = np.zeros((2, num_slots), np.int64)
    nonempty_slots = totals["virtual_slot"].to_numpy()
    sizes[nonempty_slots], row_counts[nonempty_slots] = (
        totals["size"].to_numpy(),
        totals["rows"].to_numpy(),
    )
    return sizes, row_counts


def rebalance_slots(
    owners: np.ndarray, sizes: np.ndarray, num_shards: int
) -> np.ndarray:
    """Return the shard that owns each slot after rebalancing.

    A shard above the mean load releases slots, largest first, as long as it does not fall below the mean. Released
    and unassigned slots then go to the least-loaded shard, again largest first. Unassigned empty slots are distributed
    round-robin.
    """
    owners = np.where(owners < num_shards, owners, UNASSIGNED)
    is_assigned = owners != UNASSIGNED
    loads = sum_by_group_id(owners[is_assigned], sizes[is_assigned], num_shards)
    mean_load = sizes.sum() / num_shards
    largest_first = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    min_load = loads.min()
    for slot in largest_first[is_assigned[largest_first]]:
        remaining_load = loads[owners[slot]] - sizes[slot]
        if remaining_load >= mean_load and remaining_load > min_load:
            loads[owners[slot]], owners[slot] = remaining_load, UNASSIGNED
    heap = sorted((int(load), shard) for shard, load in enumerate(loads))
    for slot in largest_first[owners[largest_first] == UNASSIGNED]:
        load, owners[slot] = heap[0]
        heapq.heapreplace(heap, (load + int(sizes[slot]), heap[0][1]))
    empty_slots = np.flatnonzero(owners == UNASSIGNED)
    owners[empty_slots] = np.arange(len(empty_slots)) % num_shards
    return owners


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map, stored as ``virtual_slot, shard, size`` under ``<folder>/version=<n>``.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    slots: int = DEFAULT_SLOTS

    def _numbers(self, suffix: str) -> list[int]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.folder}/version=*{suffix}"
        )
        statuses = (
            pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(
                pattern
            )
            or []
        )
        return sorted(
            int(status.getPath().toString().removesuffix(suffix).rpartition("=")[2])
            for status in statuses
        )

    def versions(self) -> list[int]:
        """Return the committed versions, which have a ``_SUCCESS`` marker."""
        return self._numbers("/_SUCCESS")

    def owners(self, version: int | None = None) -> np.ndarray:
        """Return the shard that owns each slot in ``version``, which defaults to the latest."""
        versions = self.versions()
        if not versions or version not in (None, *versions):
            raise ValueError(f"{self.folder} has no such version; rebalance makes one")
        table = self.spark.read.parquet(
            f"{self.folder}/version={version or versions[-1]}"
        ).toArrow()
        if len(table) != self.slots:
            raise ValueError(f"{self.folder} has {len(table)} slots, not {self.slots}")
        return table.sort_by("virtual_slot")["shard"].to_numpy()

    def rebalance(self, docs: DataFrame, num_shards: int) -> int:
        """Write a new map version that balances ``docs`` across ``num_shards`` shards, and return its number."""
        if not 1 <= num_shards <= self.slots:
            raise ValueError(f"the number of shards must be from 1 to {self.slots}")
        records = docs.select(
            virtual_slot(self.slots).alias("virtual_slot"), record_size().alias("size")
        )
        sizes, _ = _compute_slot_totals(records, self.slots)
        owners = rebalance_slots(
            self.owners() if self.versions() else np.full(self.slots, UNASSIGNED),
            sizes,
            num_shards,
        )
        version = max(self._numbers(""), default=0) + 1
        self._by_slot(owners, size=sizes).coalesce(1).write.parquet(
            f"{self.folder}/version={version}"
        )
        return version

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return ``virtual_slot, shard, old_shard`` for the slots reassigned between two versions."""
        return self._by_slot(
            self.owners(new_version), old_shard=self.owners(old_version)
        ).filter("shard != old_shard")

    def _by_slot(self, owners: np.ndarray, **extra_columns: np.ndarray) -> DataFrame:
        base_columns = {
            "virtual_slot": np.arange(self.slots, dtype=np.int32),
            "shard": owners.astype(np.int32),
        }
        return self.spark.createDataFrame(pa.table(base_columns | extra_columns))

    def assign(
        self, docs: DataFrame, payload: Column, version: int | None = None
    ) -> DataFrame:
        """Return ``doc_id, size, virtual_slot, shard, position, payload`` for every row, passing ``payload`` through.

        Positions within a shard are contiguous from 0 and ordered by slot, id and hash, so they are deterministic
        across task retries. Rows are numbered per slot, so no task sorts a whole shard. A null text counts as 0 bytes.
        Rows with a null id are assigned by their text, and duplicate rows each get their own position. Empty input
        produces no rows.
        """
        slot = virtual_slot(self.slots).alias("virtual_slot")
        digest = _record_hash().alias("digest")
        records = docs.select(
            "doc_id",
            record_size().alias("size"),
            slot,
            digest,
            payload.alias("payload"),
        )
        records = stored(records, "records")
        owners, (_, row_counts) = self.owners(version), _compute_slot_totals(
            records, self.slots
        )
        order = np.argsort(owners, kind="stable")
        slot_offsets = np.empty(self.slots, np.int64)
        slot_offsets[order] = (
            lengths_to_offsets(row_counts[order])[:-1]
            - lengths_to_offsets(sum_by_group_id(owners, row_counts, 0))[owners[order]]
        )
        index_in_slot = (
            F.row_number().over(
                Window.partitionBy("virtual_slot").orderBy("doc_id", "digest")
            )
            - 1
        )
        assigned_df = records.join(
            F.broadcast(self._by_slot(owners, first=slot_offsets)), "virtual_slot"
        )
        position = (F.col("first") + index_in_slot).alias("position")
        return assigned_df.select(
            "doc_id", "size", "virtual_slot", "shard", position, "payload"
        )

    def write_shards(
        self, docs: DataFrame, output_path: str, version: int | None = None
    ) -> None:
        """Write ``doc_id, text, virtual_slot, position`` to a new ``output_path``, partitioned by ``shard``."""
        assigned_df = (
            self.assign(docs, F.col("text"), version)
            .withColumnRenamed("payload", "text")
            .drop("size")
        )
        sorted_df = assigned_df.repartitionByRange(
            "shard", "position"
        ).sortWithinPartitions("shard", "position")
        sorted_df.write.partitionBy("shard").parquet(output_path)

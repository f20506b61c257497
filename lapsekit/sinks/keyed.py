"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.session import cached, in_small_tasks
from lapsekit.sinks.layout import (
    PartitionField,
    cluster_for_write,
    partition_glob,
    partition_filter,
    with_partition_columns,
    collect_partition_values,
)
from lapsekit.sinks.sieve import apply_bloom_filter
from lapsekit.sinks.stored import StoredDataset

NO_BATCH = -1


class KeyedTable(StoredDataset):
    """A merge-on-read table with one row per ``key``, which must not be null.

    An upsert writes only the changed rows to a new overlay directory, which readers merge with the base. Each write
    commits atomically through a single commit log entry, so an interrupted write is never partially applied. Data
    directories are immutable: a DataFrame from ``read`` is a stable snapshot and can be the input to the next write.

    A write can include a batch ID. It is skipped unless the ID is greater than every ID already applied, which makes
    batch replays idempotent.

    ``layout`` partitions the base and overlays by key columns, and lookups list only the partitions they need. It is
    committed with the base, so readers do not have to specify it. Rows are shuffled into a few files per partition,
    unless ``is_wide`` is set: then each task writes its rows directly, as a shuffle would cost more than the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        layout: Sequence[PartitionField] = (),
        max_overlays: int = 8,
        is_wide: bool = False,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self._layout = list(layout)
        self._max_overlays = max_overlays
        self._is_wide = is_wide

    @property
    def last_batch(self) -> int:
        """The highest batch ID applied, or ``NO_BATCH``."""
        return self._ledger.latest().get("batch", NO_BATCH)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined with ``keys_df``, whose columns must be part of the key.

        Only the partitions matching ``keys_df`` are listed and opened. Spark broadcasts it if it is small. For a large
        set of full keys, a Bloom filter is applied to the base before any shuffle.
        """
        state = self._state()
        layout = _parse_layout(state)
        partition_values = (
            {} if keys_df is None else collect_partition_values(keys_df, layout)
        )
        patterns = (
            [partition_glob(partition_values, [field.name for field in layout])]
            if partition_values
            else None
        )

        def read_filtered(folder: str) -> DataFrame:
            df = self._folder_rows(state, folder, patterns).filter(
                partition_filter(partition_values)
            )
            if (
                folder == state["base"]
                and keys_df is not None
                and set(keys_df.columns) == set(self.key)
            ):
                df = apply_bloom_filter(df, keys_df)
            return (
                df
                if keys_df is None
                else df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
            )

        df = read_filtered(state["base"])
        if state["overlays"]:
            changes_df = self._latest(
                [read_filtered(folder) for folder in state["overlays"]]
            )
            df = changes_df.unionByName(
                df.join(changes_df.select(*self.key), self.key, "left_anti")
            )
        derived_cols = [field.name for field in layout if field.name != field.source]
        return df.filter("NOT is_removed").drop("is_removed", *derived_cols)

    def nothing(self) -> DataFrame:
        """Return an empty DataFrame with the stored schema, without listing any directories."""
        return self._scan(self._state())

    def lookup(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the stored rows that match ``df`` on ``columns``.

        If the table does not exist yet, the result is empty and has the schema of ``df``.
        """
        return (
            self.read(df.select(*columns).distinct()) if self.exists() else df.limit(0)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may have a different schema, and reset the last applied batch ID."""
        self._write_base(
            df.withColumn("is_removed", F.lit(False)), self._layout, NO_BATCH
        )

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or update the rows of ``df``, which must be unique by key."""
        self._apply(df.withColumn("is_removed", F.lit(False)), batch)

    def merge(
        self,
        df: DataFrame,
        merge_funcs: Mapping[str, Callable[[Column, Column], Column]],
        batch: int | None = None,
    ) -> None:
        """Upsert ``df``. For existing keys, each column in ``merge_funcs`` is set to ``func(stored, new)``."""
        if not self.exists():
            self.upsert(df, batch)
            return
        merged_cols = {
            name: F.when(F.col("stored").isNull(), F.col(name)).otherwise(
                func(F.col("stored")[name], F.col(name))
            )
            for name, func in merge_funcs.items()
        }
        with cached(df):
            stored_df = self.read(df.select(*self.key)).select(
                *self.key, F.struct(*merge_funcs).alias("stored")
            )
            self.upsert(
                df.join(stored_df, self.key, "left")
                .withColumns(merged_cols)
                .drop("stored"),
                batch,
            )

    def reconcile(self, stored: DataFrame, wanted: DataFrame) -> None:
        """Delete the keys found only in ``stored``, a subset of the table, and insert those found only in ``wanted``."""
        joined_df = wanted.withColumn("is_wanted", F.lit(True)).join(
            stored.select(*self.key, F.lit(True).alias("is_stored")), self.key, "full"
        )
        changes_df = joined_df.filter("is_wanted IS NULL OR is_stored IS NULL")
        self._apply(
            changes_df.select(
                *wanted.columns, F.col("is_wanted").isNull().alias("is_removed")
            )
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Apply ``transform`` to the current snapshot and write it as the new base, preserving the last batch ID."""
        state, df = self._state(), self.read()
        transformed_df = transform(df).select(
            *df.columns, F.lit(False).alias("is_removed")
        )
        self._write_base(transformed_df, _parse_layout(state), state["batch"])

    def is_compact(self) -> bool:
        """Return whether the table is fully compacted, with no overlays."""
        return not self._state()["overlays"]

    def retired_folders(self) -> list[str]:
        """List directories outside the current snapshot, which a retention job can delete once no reader uses them."""
        state = self._state()
        unreferenced = set(self._files.names(self.rows_path)) - {
            state["base"],
            *state["overlays"],
        }
        return [f"{self.rows_path}/{folder}" for folder in sorted(unreferenced)]

    def _apply(self, changes_df: DataFrame, batch: int | None = None) -> None:
        state = self._ledger.latest()
        last_batch = state.get("batch", NO_BATCH)
        if batch is not None and batch <= last_batch:
            return
        batch = last_batch if batch is None else batch
        if not state:
            self._write_base(changes_df, self._layout, batch)
            return
        layout = _parse_layout(state)
        overlay = self._write(
            self._conform(with_partition_columns(changes_df, layout), state), layout
        )
        state |= {"overlays": [*state["overlays"], overlay], "batch": batch}
        self._ledger.record(state)
        if len(state["overlays"]) > self._max_overlays:
            self._compact(state)

    def _folder_rows(
        self, state: dict, folder: str, patterns: Sequence[str] | None = None
    ) -> DataFrame:
        return self._scan_below(state, f"{self.rows_path}/{folder}", patterns)

    def _latest(self, overlays: Sequence[DataFrame]) -> DataFrame:
        if len(overlays) == 1:
            return overlays[0]
        unioned_df = reduce(
            DataFrame.union,
            [df.withColumn("overlay", F.lit(i)) for i, df in enumerate(overlays)],
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("overlay"))
        )
        return (
            unioned_df.withColumn("overlay", recency_rank)
            .filter("overlay = 1")
            .drop("overlay")
        )

    def _compact(self, state: dict) -> None:
        """Compact the overlays into one, or into the base once their total size reaches 25% of the base size."""
        base_size, *overlay_sizes = [
            self._files.size(f"{self.rows_path}/{name}")
            for name in (state["base"], *state["overlays"])
        ]
        if sum(overlay_sizes) * 4 >= base_size:
            self.rewrite()
        else:
            changes_df = self._latest(
                [self._folder_rows(state, folder) for folder in state["overlays"]]
            )
            self._ledger.record(
                state | {"overlays": [self._write(changes_df, _parse_layout(state))]}
            )

    def _write_base(
        self, df: DataFrame, layout: Sequence[PartitionField], batch: int
    ) -> None:
        df = with_partition_columns(df, layout)
        state = {
            "schema": df.schema.jsonValue(),
            "layout": layout,
            "overlays": [],
            "batch": batch,
        }
        self._ledger.record(state | {"base": self._write(df, layout)})

    def _write(self, df: DataFrame, layout: Sequence[PartitionField]) -> str:
        folder = uuid.uuid4().hex
        partition_cols = [field.name for field in layout]
        df = (
            cluster_for_write(df, partition_cols, self.key)
            if partition_cols and not self._is_wide
            else df
        )
        with in_small_tasks(df) if self._is_wide else nullcontext(df) as output_df:
            output_df.write.partitionBy(*partition_cols).parquet(
                f"{self.rows_path}/{folder}"
            )
        return folder


def _parse_layout(state: dict) -> list[PartitionField]:
    return [PartitionField(*field) for field in state.get("layout", [])]

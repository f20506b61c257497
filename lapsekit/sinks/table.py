"""Tables that support overwrites and appends, at the table or partition level."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.session import cached
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.layout import (
    PartitionField,
    PartitionSelection,
    by_day,
    by_value,
    cluster_for_write,
    partition_glob,
    partition_filter,
    with_partition_columns,
    collect_partition_values,
)
from lapsekit.sinks.scatter import write_without_shuffle
from lapsekit.sinks.sieve import apply_bloom_filter
from lapsekit.sinks.stored import StoredDataset, IncompleteOutputError

MAX_TAILS = 500_000
"""Maximum number of tail start keys to broadcast on read. See ``Table.upsert``."""

_MAX_TAIL_LAYERS = 8


class Table(StoredDataset):
    """A Parquet table partitioned by ``partition_by``, with files sorted by ``sort_by``.

    Unsorted partitions are computed and written in small tasks, whose size can be tuned with the Spark ``settings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path)
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.settings = settings

    @property
    def note(self) -> dict:
        """The commit metadata from the last full overwrite."""
        return self._state().get("note", {})

    @property
    def room_for_tails(self) -> int:
        """The number of additional tails that can be upserted before reads require a shuffle."""
        return _remaining_tail_capacity(self._state())

    def read(self) -> DataFrame:
        """Read all rows. Raises ``IncompleteOutputError`` if the last table or partition write did not finish."""
        return self._read()

    def replace(
        self, df: DataFrame, partitions: Iterable[Sequence] = (), **note: str | int
    ) -> None:
        """Overwrite the table with ``df``, and mark it and ``partitions`` as complete with ``note`` as metadata."""
        self._claim()
        if self.exists():
            self._ledger.record({})
        df = self._placed(df, note)
        self._write(df, "overwrite", partitionOverwriteMode="static")
        finished = dict.fromkeys(map(self._folder, partitions), note)
        self._ledger.record(
            {"schema": df.schema.jsonValue(), "finished": finished, "note": note}
        )

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        start_keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``key_cols``. Keys must not be null.

        Only ``df`` is written, to a keyed table that is merged on read until the table is next rewritten.

        Pass ``start_keys`` if ``df`` holds complete *tails*: open-ended key ranges, such as all of a user's days from
        a given date onward. It has one row per combination of the trailing key columns, with the inclusive lower bound
        in the first key column. Readers drop replaced rows by joining on ``start_keys`` alone, whatever a tail's size.
        """
        if start_keys is not None:
            self._upsert_tails(df, start_keys.select(*key_cols))
            return
        if "tails" in self._state():
            self.compact()
        state = self._state()
        if "updates" not in state:
            state |= {"updates": f"updates-{uuid.uuid4().hex}", "key": list(key_cols)}
            self._updates(state).upsert(df.select(self.read().columns))
            self._ledger.record(state)
        else:
            self._updates(state).upsert(df)

    def supersede(self, df: DataFrame) -> None:
        """Atomically replace all rows, including upserts, with ``df``. A failed write leaves the table unchanged."""
        state = _without_overlays(self._state())
        snapshot = f"copy-{uuid.uuid4().hex}"
        self._write(
            self._conform(self._placed(df, self.note), state),
            "errorifexists",
            f"{self.path}/{snapshot}",
        )
        self._ledger.record(state | {"copy": snapshot})

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Apply ``transform`` to the current rows, including upserts, and overwrite the table with the result.

        The result is first written to a staging copy, which serves reads while the partitions are overwritten from it.
        An interruption at any point loses no data, and the next rewrite resumes from the copy. For an unpartitioned
        table, the staged files are moved into place to avoid encoding the rows twice.
        """
        state = _without_overlays(self._state())
        df = self._conform(self._placed(transform(self.read()), self.note), state)
        with self._files.new_folder(self.path, "copy") as staging_path:
            self._write(df, "errorifexists", staging_path)
            staged_state = state | {"copy": staging_path.rpartition("/")[2]}
            self._ledger.record(staged_state)
            if self.partition_by:
                self._write(
                    self._scan(state, staging_path),
                    "overwrite",
                    partitionOverwriteMode="static",
                )
            else:
                self._write(self._scan(state), "overwrite")
                self._ledger.record(staged_state | {"moving": True})
                for name in self._data_files(staging_path):
                    self._files.move(
                        f"{staging_path}/{name}", f"{self.rows_path}/{name}"
                    )
            self._ledger.record(state)

    def is_compact(self) -> bool:
        """Return whether the base partitions are current, with no unmerged upserts or interrupted rewrite."""
        return self._state().keys().isdisjoint(["updates", "tails", "copy"])

    def compact(self) -> None:
        """Merge any upserts into the base partitions, or finish an interrupted rewrite."""
        if self.exists() and not self.is_compact():
            self.rewrite()

    def retired_folders(self) -> list[str]:
        """List unreferenced directories from past upserts and interrupted rewrites, for a retention job to delete."""
        state = self._state()
        referenced = {
            state.get("updates"),
            state.get("copy"),
            *(layer["folder"] for layer in state.get("tails", [])),
        }
        names = set(self._files.names(self.path)) - referenced
        return [
            f"{self.path}/{name}"
            for name in sorted(names)
            if name.startswith(("updates-", "copy-"))
        ]

    def create_if_absent(self, df: DataFrame) -> None:
        """Write ``df`` unless the table exists. A partially written table counts as absent."""
        if not self.exists():
            self.replace(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, leaving existing rows unchanged."""
        state = self._ledger.latest()
        if state:
            self.compact()
            self._write(self._conform(self._placed(df, self.note), state), "append")
        else:
            self.replace(df)

    def append_missing(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        selection: PartitionSelection | None = None,
    ) -> None:
        """Append the rows of ``df`` with no null-safe match on ``key_cols``. ``df`` must already be deduplicated.

        Idempotent, even when retried after a partial write. ``selection`` avoids a full table scan, and must cover
        every partition that holds a matching row.
        """
        if not self.exists():
            self.replace(df)
            return
        self.compact()
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in key_cols
        ]
        with cached(df):
            candidates = apply_bloom_filter(
                self._read_inside(selection), df.select(*key_cols)
            )
            existing_keys = candidates.select(
                *[F.col(name).alias(f"stored_{name}") for name in key_cols]
            )
            # Semi-join first so Spark can broadcast a small batch instead of shuffling the table.
            self.append(
                df.join(
                    existing_keys.join(df, join_condition, "left_semi"),
                    join_condition,
                    "left_anti",
                )
            )

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Sequence], **note: str | int
    ) -> None:
        """Overwrite exactly ``partitions`` with ``df``, and mark each as complete with ``note`` as metadata.

        Every row must belong to one of ``partitions``. A partition with no new rows is emptied and marked complete too.
        """
        self._claim()
        self.compact()
        folders = [self._folder(partition) for partition in partitions]
        state = self._ledger.latest()
        df = self._conform(df, state)
        schema = df.schema.jsonValue()
        finished = {
            folder: metadata
            for folder, metadata in state.get("finished", {}).items()
            if folder not in folders
        }
        pending = [
            folder for folder in state.get("pending", []) if folder not in folders
        ]
        old_files = self._one_file_each(folders)

        self._ledger.record(
            {"schema": schema, "finished": finished, "pending": pending + folders}
        )
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        empty_df = df.drop(*self.partition_by).limit(0)
        for folder, old_file in old_files.items():
            if self._files.exists(old_file):
                empty_df.write.mode("overwrite").parquet(f"{self.rows_path}/{folder}")
        self._ledger.record(
            {
                "schema": schema,
                "finished": finished | dict.fromkeys(folders, note),
                "pending": pending,
            }
        )

    def finished(self, partitions: Iterable[Sequence]) -> dict[tuple, dict]:
        """Map each completed partition in ``partitions`` to its commit metadata."""
        notes = self._ledger.latest().get("finished", {})
        return {
            tuple(values): notes[self._folder(values)]
            for values in partitions
            if self._folder(values) in notes
        }

    def read_partition(self, *values) -> DataFrame:
        """Read one completed partition without listing any others."""
        if not self.finished([values]):
            raise IncompleteOutputError(
                f"{self.path} has no finished partition {self._folder(values)}"
            )
        predicate = partition_filter(
            {
                name: [value]
                for name, value in zip(self.partition_by, values, strict=True)
            }
        )
        return self._read([self._folder(values)], predicate)

    def _read_inside(self, selection: PartitionSelection | None) -> DataFrame:
        return (
            self._read(
                [partition_glob(selection, self.partition_by)],
                partition_filter(selection),
            )
            if selection
            else self._read()
        )

    def _read(
        self,
        globs: Sequence[str] | None = None,
        predicate: Column | None = None,
        changed: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows under ``globs`` that satisfy ``predicate``, merging in the upserts that match ``changed``."""
        state = self._state()
        if globs is None and state.get("pending"):
            raise IncompleteOutputError(
                f"{self.path} has half-written partitions: {', '.join(state['pending'])}"
            )
        root = f"{self.path}/{state.get('copy', 'rows')}"
        predicate = F.lit(True) if predicate is None else predicate
        base_df = (
            self._scan_moving(state, root)
            if "moving" in state
            else self._scan_below(state, root, globs)
        )
        df = self._unplaced(base_df.filter(predicate))
        if "updates" in state:
            updates = self._updates(state).read(changed).filter(predicate)
            df = updates.unionByName(
                df.join(
                    updates.select(state["key"]).distinct(), state["key"], "left_anti"
                )
            )
        return self._with_tails(df, state, globs, predicate)

    def _scan_moving(self, state: dict, staging_path: str) -> DataFrame:
        """Read a partially moved staging copy, taking each file exactly once from its current location."""
        paths = {
            name: f"{folder}/{name}"
            for folder in (staging_path, self.rows_path)
            for name in self._data_files(folder)
        }
        return self._scan(state, *paths.values())

    def _data_files(self, folder: str) -> list[str]:
        return [name for name in self._files.names(folder) if name.endswith(".parquet")]

    def _with_tails(
        self, df: DataFrame, state: dict, globs: Sequence[str] | None, predicate: Column
    ) -> DataFrame:
        for layer in state.get("tails", []):
            start_keys = self._starts(layer)
            range_col, *group_cols = key_cols = start_keys.columns
            start_keys = start_keys.toDF(*[f"start_{name}" for name in key_cols])
            in_tail = [
                df[range_col] >= start_keys[f"start_{range_col}"],
                *[df[c] == start_keys[f"start_{c}"] for c in group_cols],
            ]
            unchanged_df = df.join(
                (
                    F.broadcast(start_keys)
                    if _remaining_tail_capacity(state) >= 0
                    else start_keys
                ),
                in_tail,
                "left_anti",
            )
            tails_df = self._scan_below(
                state, f"{self.path}/{layer['folder']}/rows", globs
            )
            df = unchanged_df.unionByName(self._unplaced(tails_df.filter(predicate)))
        return df

    def _starts(self, layer: dict) -> DataFrame:
        return self._scan(layer, f"{self.path}/{layer['folder']}/starts")

    def _upsert_tails(self, df: DataFrame, start_keys: DataFrame) -> None:
        """Add a tail layer, and compact all layers into one if their number exceeds ``_MAX_TAIL_LAYERS``."""
        state = self._state()
        state["tails"] = [
            *state.get("tails", []),
            self._write_tails(df, start_keys, state),
        ]
        if len(state["tails"]) > _MAX_TAIL_LAYERS:
            range_col, *group_cols = start_keys.columns
            all_start_keys = reduce(
                DataFrame.unionByName, map(self._starts, state["tails"])
            )
            min_start_keys = (
                all_start_keys.groupBy(*group_cols)
                .agg(F.min(range_col).alias(range_col))
                .select(start_keys.columns)
            )
            merged_df = self._with_tails(
                self._unplaced(self._scan(state)), state, None, F.lit(True)
            )
            state["tails"] = [self._write_tails(merged_df, min_start_keys, state)]
        self._ledger.record(state)

    def _write_tails(self, df: DataFrame, start_keys: DataFrame, state: dict) -> dict:
        layer = {
            "folder": f"updates-{uuid.uuid4().hex}",
            "schema": start_keys.schema.jsonValue(),
        }
        root = f"{self.path}/{layer['folder']}"
        self._write(
            self._conform(self._placed(df, self.note), state),
            "errorifexists",
            f"{root}/rows",
        )
        start_keys.write.parquet(f"{root}/starts")
        return layer | {"size": self._starts(layer).count()}

    def _placed(self, df: DataFrame, note: dict) -> DataFrame:
        """Hook for subclasses to add derived partition columns to ``df`` before it is written."""
        return df

    def _unplaced(self, df: DataFrame) -> DataFrame:
        return df

    def _update_layout(self) -> list[PartitionField]:
        return [by_value(name) for name in self.partition_by]

    def _updates(self, state: dict) -> KeyedTable:
        key_cols = dict.fromkeys(
            [*(field.source for field in self._update_layout()), *state["key"]]
        )
        return KeyedTable(
            self.spark,
            f"{self.path}/{state['updates']}",
            list(key_cols),
            self._update_layout(),
        )

    def _folder(self, values: Sequence) -> str:
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, values, strict=True)
        )

    def _one_file_each(self, folders: Sequence[str]) -> dict[str, str]:
        if not self._files.exists(self.rows_path):
            return {}
        sample_files = {
            folder: self._files.last_match(f"{self.rows_path}/{folder}/*.parquet")
            for folder in folders
        }
        return {folder: file for folder, file in sample_files.items() if file}

    def _write(
        self, df: DataFrame, mode: str, folder: str | None = None, **options: str
    ) -> None:
        folder = folder or self.rows_path
        if self.partition_by and not self.sort_by:
            write_without_shuffle(
                df, folder, self.partition_by, mode, self.settings, **options
            )
        else:
            df = (
                cluster_for_write(df, self.partition_by, self.sort_by)
                if self.sort_by
                else df
            )
            df.write.mode(mode).options(**options).partitionBy(
                *self.partition_by
            ).parquet(folder)


def _without_overlays(state: dict) -> dict:
    """Return ``state`` without the upsert and staging entries that override the base partitions."""
    return {
        name: value
        for name, value in state.items()
        if name not in ("updates", "key", "tails", "copy", "moving")
    }


def _remaining_tail_capacity(state: dict) -> int:
    return MAX_TAILS - sum(layer["size"] for layer in state.get("tails", []))


class DailyTable(Table):
    """An incremental table partitioned by day of ``time_column``. Deduplication scans only the days in a batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str,
        sort_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self._days = by_day(time_column)
        super().__init__(spark, path, [*partition_by, self._days.name], sort_by)

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct day partition values of ``df``."""
        return collect_partition_values(df, [self._days])[self._days.name]

    def on(self, days: Sequence[str]) -> PartitionSelection:
        """Return the partition selection for ``days``."""
        return {self._days.name: list(days)}

    def read_days(self, days: Sequence[str]) -> DataFrame:
        """Read the partitions for ``days`` without opening or listing any others."""
        return self._read_inside(self.on(days))

    def append_missing(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        selection: PartitionSelection | None = None,
    ) -> None:
        """Append rows whose key is not in the table yet. Rows with the same key must fall on the same day."""
        super().append_missing(
            df,
            key_cols,
            (
                self.on(self.days_of(df))
                if selection is None and self.exists()
                else selection
            ),
        )

    def admit(self, df: DataFrame, key_cols: Sequence[str], batch_id: int) -> DataFrame:
        """Append and return the distinct rows not seen in earlier batches. Replaying a batch returns the same rows."""
        days = self.days_of(df)
        self.append_missing(
            df.distinct().withColumn("batch", F.lit(batch_id).cast("long")),
            key_cols,
            self.on(days),
        )
        return self.read_days(days).filter(F.col("batch") == batch_id).drop("batch")

    def _placed(self, df: DataFrame, note: dict) -> DataFrame:
        return with_partition_columns(df, [self._days])

    def _unplaced(self, df: DataFrame) -> DataFrame:
        return df.drop(self._days.name)

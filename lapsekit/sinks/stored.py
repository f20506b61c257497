"""Base class shared by all table types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsekit.sinks.files import FileSystemClient, CommitLog


class IncompleteOutputError(RuntimeError):
    """Raised when reading output that has not been fully written."""


class StoredDataset:
    """A directory of Parquet data with a commit log that stores its schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_path = f"{self.path}/rows"
        self._files = FileSystemClient(spark, self.path)
        self._ledger = CommitLog(self._files, f"{self.path}/_ledger")

    @property
    def version(self) -> int:
        """The commit log version, which increases whenever the table is replaced."""
        return self._ledger.version

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return bool(self._ledger.latest())

    def _state(self) -> dict:
        state = self._ledger.latest()
        if not state:
            raise IncompleteOutputError(f"{self.path} has not been written completely")
        return state

    def _claim(self) -> None:
        """Initialize the commit log before the first write. Data without a log is not ours and is never overwritten."""
        if not self._ledger.version:
            if self._files.exists(self.rows_path):
                raise FileExistsError(
                    f"{self.rows_path} exists, but was not written as a lapsekit table"
                )
            self._ledger.record({})

    def _scan(self, state: dict, *paths: str, **options: str) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _scan_below(
        self, state: dict, base_path: str, patterns: Sequence[str] | None
    ) -> DataFrame:
        """Read the partitions under ``base_path`` that match the glob ``patterns``, or all of them if ``None``."""
        if patterns is None:
            return self._scan(state, base_path)
        paths = [
            path
            for pattern in patterns
            for path in self._files.matches(f"{base_path}/{pattern}")
        ]
        return self._scan(state, *paths, basePath=base_path)

    def _conform(self, df: DataFrame, state: dict) -> DataFrame:
        """Validate ``df`` against the table schema and match its column order. Mixed schemas would be unreadable."""
        if not state:
            return df
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(state["schema"])
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"{self.path} has the columns {expected_types}, not {dict(df.dtypes)}"
            )
        return df.select(*expected_types)

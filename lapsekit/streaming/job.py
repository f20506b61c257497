"""Base class and default settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsekit.sinks.layout import DEFAULT_BUCKETS
from lapsekit.sinks.table import Table
from lapsekit.spec import ChurnSpec

# State grows with the data, so keep it on disk in RocksDB. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in the shared directory ``target`` and resumes from it."""

    keeps_state = False
    """Whether ``transform`` uses Spark's state store."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        spec: ChurnSpec,
        user_buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.target = target.rstrip("/")
        self.spec = spec
        self.user_buckets = user_buckets

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New or updated rows are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        store_batch = self._store_with_state if self.keeps_state else self.store
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(store_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.target}/_checkpoint")
        with _default_settings(self.spark, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _store_with_state(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch in a staging table, then pass the staged rows to ``store``.

        Spark updates the state store each time the batch is evaluated. Staging evaluates it exactly once, even if
        ``store`` reads it several times or skips an already committed batch.
        """
        staging_table = Table(self.spark, f"{self.target}/latest_batch")
        staging_table.replace(batch_df)
        self.store(staging_table.read(), batch_id)


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies the configuration when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

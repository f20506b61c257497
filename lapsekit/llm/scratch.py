"""Intermediate tables materialized in the cluster's shared scratch directory, so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lapsekit.session import scratch_folder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = Lock()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. With concurrent callers, only the thread that enabled it disables it."""
    with _SHUFFLE_CLEANUP_LOCK:
        was_disabled = spark.conf.get(SHUFFLE_CLEANUP_KEY) != "true"
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _SHUFFLE_CLEANUP_LOCK:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")


class ScratchTable:
    """``rows`` computed once into a new folder under ``spark.checkpoint.dir``.

    The written table replaces their lineage, so Spark is told to free the shuffle files behind it at once.
    """

    def __init__(self, df: DataFrame, purpose: str):
        spark = df.sparkSession
        self._folder = scratch_folder(spark, purpose)
        with _enable_shuffle_cleanup(spark):
            df.write.option("compression", "zstd").parquet(self._folder)
        self.rows = spark.read.schema(df.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete this table's directory. Call once a later table has replaced it."""
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a scratch table and read it back."""
    return ScratchTable(df, purpose).rows

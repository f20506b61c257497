"""Helpers for Spark sessions, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_SETTINGS = {
    # All action table scans generate the same code; omitting stage IDs from class names lets Spark compile it once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Feature stages expand each shuffled row into dozens, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}
"""Performance tuning settings. They do not affect results."""

SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
}
"""Smaller partitions for jobs whose data is much larger in memory than the compressed input Spark uses to size tasks."""

NARROW_ROW_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.files.maxPartitionBytes": "8m",
    # Spark estimates the cost of opening a file at 4 MB, so each read task is assigned only a few of these files.
    "spark.sql.files.maxRecordsPerFile": "200000",
}
"""Even smaller partitions for events, labels and daily counts, where a million rows compress to a few megabytes."""

_MIN_SHUFFLE_PARTITIONS = 512


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's tuning. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lapsekit").config(
        map={**DEFAULT_SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, inside the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapsekit-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_task_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Clone the session and apply ``SMALL_TASK_SETTINGS`` and ``settings`` without affecting other jobs.

    Shuffles start with many partitions, which adaptive query execution (AQE) coalesces to the advisory size.
    """
    session = spark.newSession()
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    n_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    tuning = {
        initial_partitions_key: str(max(n_partitions, _MIN_SHUFFLE_PARTITIONS)),
        "spark.sql.codegen.useIdInClassName": "false",
    }
    for key, value in inherited_settings.items():
        # A second getOrCreate call leaves application-level settings on the session, and those cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in {**SMALL_TASK_SETTINGS, **tuning, **(settings or {})}.items():
        session.conf.set(key, value)
    return session


@contextmanager
def in_small_tasks(
    df: DataFrame, settings: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Yield ``df`` bound to a ``small_task_session``.

    This only sizes post-shuffle tasks. Input splits still use the settings of the session that opened the files.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    session = small_task_session(spark, settings)
    df.createGlobalTempView(view_name)
    try:
        yield session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize_wide(
    df: DataFrame, prefix: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` using small tasks, for output rows that are much wider than their input."""
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    with in_small_tasks(df, settings) as output_df:
        output_df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for reuse within the block. This also lets Spark plan joins using its actual size."""
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = 12,
) -> list[Result]:
    """Apply ``func`` to each item, submitting the Spark jobs concurrently. Results preserve the order of ``items``."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

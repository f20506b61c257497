"""Readers for logs stored as one table per action, with the columns ``id``, ``time`` and, for activity, ``plan``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType

from lapsekit.session import map_concurrently
from lapsekit.spec import ChurnSpec

_ALLOWED_TYPES = {
    "id": ((IntegralType, StringType), "an integer or text"),
    "time": ((TimestampNTZType,), "a timestamp without time zone"),
    "plan": ((StringType,), "text"),
}


class SourceError(ValueError):
    """Raised when a source table is missing or does not have the expected schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the source table path ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_columns(
    action: str, spec: ChurnSpec, id_type: str = "bigint"
) -> dict[str, str]:
    """Return the expected column names and types of an action table."""
    columns = {"id": id_type, "time": "timestamp_ntz"}
    return columns | {"plan": "string"} if action in spec.activity_actions else columns


def table_schema(action: str, spec: ChurnSpec, id_type: str = "bigint") -> str:
    """Return ``table_columns`` as a DDL schema string."""
    return ", ".join(
        f"{name} {dtype}"
        for name, dtype in table_columns(action, spec, id_type).items()
    )


def stack_actions(tables: Mapping[str, DataFrame], spec: ChurnSpec) -> DataFrame:
    """Union batch or streaming action tables into one event log tagged by action, without filtering or deduplicating.

    Raises ``SourceError`` with the table name if a column is missing or has the wrong type.
    """
    event_dfs = {action: _as_events(action, df, spec) for action, df in tables.items()}
    string_id_tables = [
        action
        for action, df in event_dfs.items()
        if isinstance(df.schema["user_id"].dataType, StringType)
    ]
    if 0 < len(string_id_tables) < len(event_dfs):
        raise SourceError(
            f"id is text in {', '.join(string_id_tables)} but an integer in the other action tables"
        )
    return reduce(DataFrame.union, event_dfs.values())


def _as_events(action: str, df: DataFrame, spec: ChurnSpec) -> DataFrame:
    if action not in spec.actions:
        raise SourceError(f"table {action} is not a configured action")
    types = {field.name.lower(): field.dataType for field in df.schema}
    columns = table_columns(action, spec)
    for column in columns:
        allowed_types, description = _ALLOWED_TYPES[column]
        if column not in types:
            raise SourceError(f"table {action} has no column {column}")
        if not isinstance(types[column], allowed_types):
            raise SourceError(
                f"table {action}: {column} must be {description}, not {types[column].simpleString()}"
            )
    plan_expr = "plan" if "plan" in columns else "CAST(NULL AS STRING)"
    return df.selectExpr(
        "id AS user_id", f"'{action}' AS action", "time AS ts", f"{plan_expr} AS plan"
    )


def read_action_tables(
    spark: SparkSession, data_dir: str, actions: Sequence[str]
) -> dict[str, DataFrame]:
    """Read each action's Parquet table. Schemas are inferred so a missing column is not silently read as nulls."""

    def read_table(action: str) -> DataFrame:
        try:
            return spark.read.parquet(table_path(data_dir, action))
        except AnalysisException as error:
            raise SourceError(
                f"table {action} cannot be read from {table_path(data_dir, action)}"
            ) from error

    return dict(zip(actions, map_concurrently(spark, read_table, actions), strict=True))


def source_fingerprint(
    spark: SparkSession, data_dir: str, actions: Sequence[str]
) -> str:
    """Fingerprint the action tables by directory, file count, total size and latest modification time."""
    files = spark.read.load(
        [table_path(data_dir, action) for action in actions],
        "binaryFile",
        recursiveFileLookup=True,
    )
    file_stats = files.agg(
        F.count("*"), F.sum("length"), F.unix_micros(F.max("modificationTime"))
    ).first()
    return " ".join(map(str, [data_dir, *file_stats]))


def read_events(
    spark: SparkSession,
    data_dir: str,
    spec: ChurnSpec,
    actions: Sequence[str] | None = None,
) -> DataFrame:
    """Read the action tables in ``data_dir`` as one event log. ``actions`` defaults to all configured actions."""
    return stack_actions(
        read_action_tables(spark, data_dir, actions or spec.actions), spec
    )


def read_activity(spark: SparkSession, data_dir: str, spec: ChurnSpec) -> DataFrame:
    """Read ``(user_id, ts, plan)`` from the action tables that count as activity, including duplicates."""
    return read_events(spark, data_dir, spec, spec.activity_actions).drop("action")

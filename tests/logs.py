"""Helpers for building small test event logs. Events are ``(user_id, action, time, plan)`` tuples; plan is optional."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapsekit import WEB_PRODUCT, ChurnSpec
from lapsekit.session import create_local_dataframe
from lapsekit.sources.feed import FEED_TABLE, feed_schema

SMALL_SPEC = replace(
    WEB_PRODUCT,
    actions=("eduse", "ed20", "seo"),
    activity_actions=("eduse",),
    mean_actions=("ed20",),
    lookbacks=(0, 2),
).between(date(2014, 3, 1), date(2014, 3, 5))
"""A spec with three actions, two lookbacks and five days, which exercises every job while keeping tests fast."""

# Synthetic plan names prone to corruption: null markers, escapes, whitespace and non-BMP Unicode characters.
EDGE_CASE_PLANS = [
    None,
    "",
    "NULL",
    "\\N",
    "\\\\N",
    " pro ",
    "a\tb",
    "a\\tb",
    "a\r\nb",
    "end\\",
    '"q", x',
    "\0",
    "ｐ",
    "🚀",
]

EDGE_CASE_EVENTS = [
    *[(-7, "eduse", "2014-03-09 02:30:00", plan) for plan in EDGE_CASE_PLANS],
    (-7, "vprice", "2014-03-09 02:30:00", "x" * 5000),
    (-7, "ed20", "2014-03-09 01:59:59"),
    (-7, "ed20", "2014-03-09 02:00:01"),
    (-7, "vprice", "2014-03-10 02:30:00", "pro"),
    (-7, "vprice", "2014-03-10 02:30:00.000001", None),
    (0, "ed50", "1969-12-31 23:59:59.5"),
    (0, "ed50", "0001-01-01 00:00:00"),
    (0, "landan", "1582-10-10 12:00:00", "free"),
    (0, "landan", "2014-06-17 23:59:59.999999", "free"),
    (0, "landan", "2014-07-15 00:00:00", "free"),
    (0, "landan", "9999-12-01 23:59:59", "free"),
    (2**63 - 1, "eduse", "1000-01-01 00:00:00", "free"),
    (2**63 - 1, "eduse", "2014-01-01 00:00:00", "free"),
    (2**63 - 1, "seo", "2014-01-29 00:00:00"),
    (2**63 - 1, "custdom", "2014-01-28 23:59:59.9"),
    (None, "eduse", None, None),
    (None, "eduse", None, None),
    (11, "landan", None, "pro"),
]

# Synthetic deliveries, most of them intentionally invalid: ``(delivery_id, received, action, id, time, plan)``.
EDGE_CASE_DELIVERIES = [
    (1, "2014-08-03 00:00:00", "eduse", -7, "2014-08-01 00:00:00", "pro"),
    (1, "2014-08-03 00:00:00", "eduse", -7, "2014-08-01 00:00:00", "pro"),
    (2, "2014-08-03 00:00:01", "eduse", -7, "2014-08-01 00:00:00", "pro"),
    (3, "2014-08-03 12:00:00", "eduse", -7, "2014-08-03 11:00:00", None),
    (4, "2014-08-11 00:00:00", "eduse", -7, "2014-03-09 02:30:00", None),
    (5, "2014-08-12 00:00:00", "ed20", -7, "0001-01-01 00:00:00", "kept"),
    (6, "2014-08-12 00:00:00", "eduse", -7, "0000-01-01 00:00:00", None),
    (7, "2014-08-12 00:00:00", "eduse", -7, "2014-08-05 10:00:00\n", None),
    (8, "2014-08-12 00:00:00", "eduse", -7, "2014-08-05 23:59:60", None),
    (9, "2014-08-12 00:00:00", "eduse", -7, "２０１４-08-05 10:00:00", None),
    (10, "2014-08-12 00:00:00", "eduse", -7, "1900-02-29 10:00:00", None),
    (11, "2014-08-12 00:00:00", None, None, None, None),
]


def parse_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def _typed_events(events: Iterable[Sequence]) -> list[tuple]:
    return [
        (user_id, action, parse_datetime(ts), plan[0] if plan else None)
        for user_id, action, ts, *plan in events
    ]


def _typed_deliveries(deliveries: Iterable[Sequence]) -> list[tuple]:
    return [
        (delivery_id, parse_datetime(received), *rest)
        for delivery_id, received, *rest in deliveries
    ]


def event_frame(
    spark: SparkSession, events: Iterable[Sequence], id_type: str = "bigint"
) -> DataFrame:
    return create_local_dataframe(
        spark,
        _typed_events(events),
        f"user_id {id_type}, action string, ts timestamp_ntz, plan string",
    )


def feed_frame(
    spark: SparkSession, deliveries: Iterable[Sequence], id_type: str = "bigint"
) -> DataFrame:
    return create_local_dataframe(
        spark, _typed_deliveries(deliveries), feed_schema(id_type)
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(
        *[table[name].to_pylist() for name in columns or table.column_names],
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _add_file(
    data_dir: Path, table_name: str, rows: list[tuple], schema: pa.Schema
) -> None:
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    pq.write_table(
        table, data_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    )


def add_events(
    data_dir: Path, events: Iterable[Sequence], spec: ChurnSpec, text_ids: bool = False
) -> str:
    """Append one Parquet file to each action table in ``data_dir``."""
    rows = _typed_events(events)
    for action in spec.actions:
        columns = [
            ("id", pa.string() if text_ids else pa.int64()),
            ("time", pa.timestamp("us")),
        ]
        columns += [("plan", pa.string())] if action in spec.activity_actions else []
        _add_file(
            data_dir,
            action,
            [(user_id, *rest) for user_id, name, *rest in rows if name == action],
            pa.schema(columns),
        )
    return str(data_dir)


def add_deliveries(
    data_dir: Path, deliveries: Iterable[Sequence], text_ids: bool = False
) -> str:
    """Append one Parquet file to the feed table in ``data_dir``."""
    id_type = pa.string() if text_ids else pa.int64()
    column_types = [
        pa.int64(),
        pa.timestamp("us"),
        pa.string(),
        id_type,
        pa.string(),
        pa.string(),
    ]
    schema = pa.schema(
        zip(
            ["delivery_id", "received", "action", "id", "time", "plan"],
            column_types,
            strict=True,
        )
    )
    _add_file(data_dir, FEED_TABLE, _typed_deliveries(deliveries), schema)
    return str(data_dir)


def copy_with_edge_cases(
    source_dir: Path, target_dir: Path, events: Iterable[Sequence] = EDGE_CASE_EVENTS
) -> str:
    for name in (*WEB_PRODUCT.actions, FEED_TABLE, "orders", "events"):
        (target_dir / f"{name}.parquet").mkdir()
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            target_dir / f"{name}.parquet" / "sample.parquet",
        )
    orders = pq.read_table(source_dir / "orders.parquet")
    original_priorities = orders["o_orderpriority"].to_pylist()
    priorities = [
        (None, "9-UNKNOWN", priority)[min(n % 9, 2)]
        for n, priority in enumerate(original_priorities)
    ]
    orders = orders.drop_columns("o_orderpriority").append_column(
        "o_orderpriority", pa.array(priorities)
    )
    pq.write_table(orders, target_dir / "orders.parquet" / "sample.parquet")
    add_events(target_dir, events, WEB_PRODUCT)
    return add_deliveries(target_dir, EDGE_CASE_DELIVERIES)


def data_file_mtimes(data_dir: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``data_dir``, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(data_dir).rglob("*.parquet")
        if path.is_file()
    }


@contextmanager
def only_readable(data_dir: str | Path, pattern: str) -> Iterator[None]:
    """Temporarily corrupt every data file under ``data_dir`` whose path does not match ``pattern``."""
    backups = {
        path: path.read_bytes()
        for path in data_file_mtimes(data_dir)
        if not re.search(pattern, str(path))
    }
    assert backups
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in backups.items():
        path.write_bytes(content)

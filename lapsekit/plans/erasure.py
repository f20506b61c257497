"""Process user deletion requests.

Labels and features never depend on other users, so a user's rows can be filtered out without recomputing anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.plans.warehouse import step
from lapsekit.session import map_concurrently, materialize, create_local_dataframe
from lapsekit.sinks.keyed import KeyedTable
from lapsekit.sinks.table import Table
from lapsekit.sources.action_tables import SourceError

_REPORT_SCHEMA = "output string, n_before bigint, n_after bigint, n_users_erased bigint, n_users_after bigint"


class IncompleteErasureError(RuntimeError):
    """Raised when users were erased from all tables but may remain in superseded ``folders`` from earlier runs."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"remove these superseded folders to complete the erasure: {', '.join(folders)}"
        )
        self.folders = folders


def _count_rows_and_users(
    df: DataFrame, users_to_erase: DataFrame
) -> tuple[int, int, int]:
    """Count the rows in ``df``, its distinct users, and how many of those are in ``users_to_erase``."""
    if (dict(df.dtypes)["user_id"] == "string") != (
        dict(users_to_erase.dtypes)["user_id"] == "string"
    ):
        raise SourceError(
            "the requests and the stored table must both have text ids, or both integers"
        )
    counts_by_user = (
        df.groupBy("user_id")
        .count()
        .join(users_to_erase.withColumn("requested", F.lit(True)), "user_id", "left")
    )
    return tuple(
        counts_by_user.agg(
            F.coalesce(F.sum("count"), F.lit(0)),
            F.count("user_id"),
            F.count("requested"),
        ).first()
    )


def erase_users(
    tables: Mapping[str, Table | KeyedTable], requests: DataFrame
) -> DataFrame:
    """Delete all rows for the requested users from ``tables``. ``requests`` needs a ``user_id`` and can be any size.

    Returns ``output, n_before, n_after, n_users_erased, n_users_after``, counted before and after deletion. Rows with
    a null ID are kept. A compacted table with no matching users is not rewritten, and an interrupted erasure is safe
    to rerun.

    The library never deletes superseded folders left by earlier runs. If any exist, the users are still erased from
    the tables, and ``IncompleteErasureError`` is then raised with the list of folders.
    """
    spark = requests.sparkSession
    users_to_erase = materialize(
        requests.select("user_id").dropna().distinct(), "requests"
    )

    def erase_from_table(table_name: str) -> tuple:
        table = tables[table_name]
        with step(table_name):
            n_before, n_users, n_erased = _count_rows_and_users(
                table.read(), users_to_erase
            )
            n_after = n_before
            if n_erased or not table.is_compact():
                table.rewrite(
                    lambda df: df.join(users_to_erase, "user_id", "left_anti")
                )
                n_after, n_users, _ = _count_rows_and_users(
                    table.read(), users_to_erase
                )
        return table_name, n_before, n_after, n_erased, n_users

    report_rows = map_concurrently(spark, erase_from_table, tables)
    if superseded_folders := [
        folder for table in tables.values() for folder in table.retired_folders()
    ]:
        raise IncompleteErasureError(superseded_folders)
    return create_local_dataframe(spark, report_rows, _REPORT_SCHEMA)

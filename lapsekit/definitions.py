"""Reference SQL definitions for the built-in queries.

Each package keeps them in its ``sql`` folder. They are written for DuckDB as straightforward joins, share no logic with
the Spark plans, and serve both as documentation and as the expected results in tests.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql_definition(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from ``package`` and prepend the shared definitions in ``vocabulary.sql``."""
    shared_sql = (
        files("lapsekit").joinpath("sql", "vocabulary.sql").read_text(encoding="utf-8")
    )
    query_sql = (
        files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"

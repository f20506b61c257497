"""Reference DuckDB SQL for the corpus queries with exact results. It shares no logic with the operators."""

from importlib.resources import files


def load_corpus_sql(name: str) -> str:
    """Return the contents of ``sql/<name>.sql``."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")

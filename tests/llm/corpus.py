"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use for outputs or intermediate values.
CONFLICTING_COLUMN_NAMES = "result score spans ids target sender counted size shard payload findings row copy root found draw".split()


def prose(
    seed: int, n_words: int, syllables: str = "th er an in on ble ing wh ou st"
) -> str:
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "One  TWO\tthree",
    "  leading and trailing  ",
    "a▁b ▁▁ c d e\x85f\x1cg",
    "\0 nul\0inside � <s> </s> <unk>",
    "ÉCOLE İstanbul ǅ ß ﬁ Ａ é",
    "🚀 日本語のテキスト 한국어 العربية 👩‍👩‍👧",
    "12345 !!! ...",
    "́́",
    "x" * 70_000,
    "again " * 3000,
    prose(1, 30_000),
    "same text twice over in two rows",
    "same text twice over in two rows",
]


def documents(
    spark: SparkSession,
    texts: Iterable,
    ids: Iterable | None = None,
    langs: Iterable = (),
) -> DataFrame:
    """Create a two-partition documents DataFrame with extra columns to expose column name collisions."""
    texts, langs = list(texts), iter(langs)
    id_text_pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    rows = [
        (doc_id, text, next(langs, None), None, len(text) if text else None)
        for doc_id, text in id_text_pairs
    ]
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .repartition(2)
        .withColumns(extra_columns)
    )


def write_tables(path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts sorted by ``doc_id``, with null IDs last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def split(text: str | None, token_pattern: str) -> list[str]:
    return re.findall(token_pattern, (text or "").encode().lower().decode())


def split_on_whitespace(text: str | None) -> list[str]:
    return split(text, r"[^\x20\x09-\x0D]+")


def split_on_non_alphanumeric(text: str | None) -> list[str]:
    return split(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

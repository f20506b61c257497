"""Bloom filtering of a large table before joining it with a batch that is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_KEYS = 20_000
_KEYS_PER_WORD = 4
_MAX_WORDS = 2**20


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a null-safe match in ``keys_df``, plus some false positives.

    The keys are broadcast as a Bloom filter of bounded size, so the exact join that follows shuffles few rows.
    Returns ``df`` unfiltered if there are too few keys to benefit, or if the key types differ and so hash differently.
    """
    num_keys = keys_df.count()
    if num_keys < _MIN_KEYS or not set(keys_df.dtypes) <= set(df.dtypes):
        return df
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys_df.columns)})"
    word_idx = f"pmod(shiftright({key_hash}, 18), {min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom = keys_df.groupBy(F.expr(word_idx).alias("sieve_word")).agg(
        F.expr(f"bit_or({mask})").alias("sieve_bits")
    )
    return df.join(
        F.broadcast(bloom),
        F.expr(f"sieve_word = {word_idx} AND (~sieve_bits & ({mask})) = 0"),
        "left_semi",
    )

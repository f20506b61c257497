"""Bucketing of numeric values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_LOWER_BOUNDS = (0, 1, 2, 7, 28)
"""Bucket lower bounds used for days and counts in reports."""


def bucketize(
    value: Column, lower_bounds: Sequence[int] = BUCKET_LOWER_BOUNDS
) -> Column:
    """Return the largest lower bound less than or equal to ``value``, or null if there is none."""
    return F.coalesce(
        *[F.when(value >= bound, bound) for bound in sorted(lower_bounds, reverse=True)]
    )

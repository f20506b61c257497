"""Predefined queries over the source tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.sources.action_tables import read_events
from lapsekit.spec import WEB_PRODUCT


def stack_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the action table schemas and union all rows, tagging each with its action."""
    return read_events(spark, data_dir, WEB_PRODUCT)

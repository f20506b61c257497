"""Churn labels, point-in-time features, reports and models from raw action logs, on Apache Spark."""

from lapsekit.spec import WEB_PRODUCT, ChurnSpec

__all__ = ["WEB_PRODUCT", "ChurnSpec"]

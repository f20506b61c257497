"""Aggregate reports on sources, engagement, churn and features."""

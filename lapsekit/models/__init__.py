"""Churn and engagement models. All fitting is distributed; only coefficients and small aggregates are collected."""

"""Parquet tables written with Spark's built-in save modes, each with a commit log of completed writes.

A table at ``<path>`` stores its data in ``<path>/rows`` and its commit log in ``<path>/_ledger``. Each table supports
only one writer at a time.
"""

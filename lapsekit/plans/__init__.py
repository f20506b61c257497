"""Batch jobs that build and refresh stored tables."""

"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark: events can arrive months late and would be dropped, and a timestamp skewed by decades would
advance it past all valid data. Final results do not depend on batching, arrival order or restarts.
"""

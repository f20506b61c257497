"""Lazy DataFrame transformations for activity, labels and features.

There are three common input schemas:

* ``events``: the event log ``(user_id, action, ts, plan)``.
* ``activity``: the events that count as user activity, as ``(user_id, ts, plan)``.
* ``summary``: events aggregated to one row per user, day and action.

To avoid data skew, events are always rolled up to daily grain, with partial aggregation, before partitioning by user.
An account that generates a third of the log then has no more rows than any other daily active user.
"""

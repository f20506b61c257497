"""Readers that normalize source logs to the event log schema ``(user_id, action, ts, plan)`` used by all operators."""

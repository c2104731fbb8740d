"""Idempotent writers for the bar history, alert log, reports and replicas."""

"""Reusable DataFrame operators: aggregates, distributions and joins."""

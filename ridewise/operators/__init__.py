"""Reusable DataFrame operators: lookups, deduplication, ranking, windows, layouts."""

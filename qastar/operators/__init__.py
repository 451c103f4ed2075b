"""Reusable DataFrame operators: deduplication, joins, quality checks, graphs, sketches, merges."""

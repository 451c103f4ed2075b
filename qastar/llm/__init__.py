"""Preparing text for language models: cleaning, deduplication, scoring, search, archives and packing."""

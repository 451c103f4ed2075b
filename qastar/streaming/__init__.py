"""Structured Streaming jobs that keep the models up to date as raw files arrive."""

"""Structured Streaming jobs that keep results current as post files arrive."""

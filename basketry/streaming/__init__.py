"""Structured Streaming jobs that keep event summaries current."""

"""Structured Streaming jobs: keyed ingest with daily totals, and the change log."""

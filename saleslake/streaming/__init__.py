"""Structured Streaming jobs: exactly-once loads, de-duplication, alerts and running counts."""

"""Structured Streaming jobs: ingest, usage split, alerting, hourly state, dedup and feeds."""

"""Structured Streaming jobs: incremental ingest and streaming hourly feeds."""

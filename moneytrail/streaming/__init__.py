"""Structured Streaming jobs: incremental monitors and exactly-once feed ingest."""

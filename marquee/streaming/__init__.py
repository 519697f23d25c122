"""Structured Streaming jobs: incremental aggregates, upserts, de-duplication and file ingest."""

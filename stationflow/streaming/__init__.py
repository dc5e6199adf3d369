"""Structured Streaming jobs: message ingestion, once-only file processing,
and feature tables kept current from the event stream."""

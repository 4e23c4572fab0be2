"""Structured Streaming jobs: running counts, windowed counts, keyed upserts, file ingestion."""

"""Structured Streaming jobs: file ingest into bronze and the revision feed."""

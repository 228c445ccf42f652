"""Structured Streaming jobs: bar ingest, tick bars and refreshed features and signals."""

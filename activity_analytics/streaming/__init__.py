"""Structured Streaming jobs: continuous ingestion and running counts."""

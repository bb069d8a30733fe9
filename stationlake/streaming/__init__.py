"""Continuous ingestion and running aggregates with Structured Streaming."""

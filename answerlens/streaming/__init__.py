"""Structured Streaming ingestion and incrementally maintained tables."""

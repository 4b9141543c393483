"""Structured Streaming ingestion and running totals."""

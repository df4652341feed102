"""Structured Streaming ingest and running totals."""

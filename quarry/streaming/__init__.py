"""Streaming jobs over landing files: ingestion, customer upserts and daily totals."""

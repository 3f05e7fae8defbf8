"""Structured Streaming versions of the ingest and upsert jobs."""

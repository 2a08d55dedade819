"""Streaming versions of the ingest, deduplication, counting and scoring jobs."""

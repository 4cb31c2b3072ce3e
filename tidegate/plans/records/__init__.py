"""Ingest a raw stream into content-based buckets and text archives."""

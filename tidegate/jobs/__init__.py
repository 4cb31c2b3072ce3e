"""Ingestion jobs that build and run streaming queries from settings."""

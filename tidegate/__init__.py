"""Exactly-once streaming ingest of JSON messages into partitioned Parquet tables, on Spark."""

__version__ = "0.1.0"

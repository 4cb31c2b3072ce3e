"""Partitioned Parquet tables on any Hadoop file system, and their catalog entries."""

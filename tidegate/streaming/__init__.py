"""Micro-batch processing and exactly-once sinks."""

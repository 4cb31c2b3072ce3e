"""Ingest raw device stream records without decoding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.jobs.record_ingest import RecordIngest
from tidegate.jobs.settings import StreamSettings
from tidegate.plans.common import job_paths
from tidegate.sources.datasets import table_path
from tidegate.storage.scratch import Workspace


def land_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw records partitioned by arrival hour and return them with hex-encoded payloads."""
    paths = job_paths(Workspace(spark, "whole_records"), "table")
    job = RecordIngest(
        spark, StreamSettings(source=table_path(data_dir, "device_stream"), **paths)
    )
    job.catch_up()
    records = job.table.read().withColumn("payload", F.hex("payload"))
    return records.withColumnRenamed("payload", "payload_hex")

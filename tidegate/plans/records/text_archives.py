"""Archive the device stream as text files and replay it from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs.archive import ArchiveSettings, TextArchive, write_segments
from tidegate.jobs.bucket_ingest import BucketIngest
from tidegate.plans.common import bucket_settings, job_paths, count_rows_and_devices
from tidegate.sources.datasets import read_table, table_path
from tidegate.storage.scratch import Workspace
from tidegate.streaming.text_archive import TextArchiveSink


def archive_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream without parsing it and return the archived lines."""
    return _build_archive(Workspace(spark, "archive"), data_dir).read()


def replay_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the name buckets from the text archive and count rows and devices per name."""
    workspace = Workspace(spark, "replay")
    settings = bucket_settings(
        workspace, _build_archive(workspace, data_dir).path, source_format="text"
    )
    job = BucketIngest(spark, settings)
    job.catch_up()
    return count_rows_and_devices(job.buckets.read(), ["name"])


def roll_text_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each shard to text files rolled by age, inactivity and size; summarize each file."""
    path = Workspace(spark, "segments").claim("archive")
    return write_segments(read_table(spark, data_dir, "device_stream"), path)


def _build_archive(workspace: Workspace, data_dir: str) -> TextArchiveSink:
    source = table_path(data_dir, "device_stream")
    job = TextArchive(
        workspace.spark,
        ArchiveSettings(source=source, **job_paths(workspace, "archive")),
    )
    job.catch_up()
    return job.archive

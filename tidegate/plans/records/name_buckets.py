"""Ingest the device stream into bucket directories derived from each record's content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.functions.time_layout import DAILY
from tidegate.jobs.bucket_ingest import BucketIngest, named_records
from tidegate.operators.bucket_split import split_buckets
from tidegate.plans.common import (
    bucket_settings,
    compare_row_counts,
    create_playback,
    count_rows_and_devices,
)
from tidegate.sources.datasets import read_table, table_path
from tidegate.sources.positions import AT_TIMESTAMP, LATEST
from tidegate.storage.scratch import Workspace, materialize


def ingest_device_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw device records into one bucket per name and return the stored records."""
    settings = bucket_settings(
        Workspace(spark, "by_name"), table_path(data_dir, "device_stream")
    )
    job = BucketIngest(spark, settings)
    job.catch_up()
    return job.buckets.read().drop("bucket")


def ingest_by_name_from_timestamp(
    spark: SparkSession, data_dir: str, start_time: str = "2024-10-27 12:00:00"
) -> DataFrame:
    """Replay the stream from `start_time` and count stored rows and devices per name."""
    settings = bucket_settings(
        Workspace(spark, "from_timestamp"),
        table_path(data_dir, "device_stream"),
        start_position=AT_TIMESTAMP,
        start_time=start_time,
    )
    job = BucketIngest(spark, settings)
    job.catch_up()
    return count_rows_and_devices(job.buckets.read(), ["name"])


def ingest_by_name_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: str = "2024-10-27 18:00:00",
    stop: str = "2024-10-27 21:00:00",
) -> DataFrame:
    """Start from the latest position, stop, and restart; count rows per name after each run.

    Records that predate the first start are skipped; those arriving while the job is down are read.
    """
    workspace = Workspace(spark, "from_latest")
    stream = create_playback(workspace, data_dir, "device_stream")
    settings = bucket_settings(workspace, stream.path, start_position=LATEST)

    stream.deliver_before(first_start)
    first_run = BucketIngest(spark, settings)
    first_run.catch_up()
    stream.deliver_before(stop)
    first_run.catch_up()
    counts_after_stop = materialize(first_run.buckets.read().groupBy("name").count())

    stream.deliver_rest()
    second_run = BucketIngest(spark, settings)
    second_run.catch_up()
    workspace.discard(stream.path)
    return compare_row_counts(
        ["name"],
        rows_after_stop=counts_after_stop,
        rows_at_end=second_run.buckets.read(),
    )


def bucket_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket records by arrival date and first character of the device ID instead of by name."""
    id_prefix = F.lower(F.regexp_substr("deviceId", F.lit(r"\A[A-Za-z0-9]")))
    bucket_rule = {
        "day": DAILY.values("arrived_at")["logday"],
        "initial": F.coalesce(id_prefix, F.lit("other")),
    }
    settings = bucket_settings(
        Workspace(spark, "own_rule"), table_path(data_dir, "device_stream")
    )
    job = BucketIngest(spark, settings, bucket_rule)
    job.catch_up()
    return job.buckets.read()


def compact_name_buckets(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Compact each name bucket after several batches and return its row and file counts."""
    workspace = Workspace(spark, "compact_buckets")
    stream = create_playback(workspace, data_dir, "device_stream")
    job = BucketIngest(spark, bucket_settings(workspace, stream.path))
    for _ in stream.in_stages(n_batches):
        job.catch_up()
    workspace.discard(stream.path)

    files_before = materialize(job.buckets.files().groupBy("bucket").count())
    job.compact()
    file_counts = compare_row_counts(
        ["bucket"], files_before=files_before, files_after=job.buckets.files()
    )
    row_counts = compare_row_counts(["bucket", "name"], n_rows=job.buckets.read())
    return row_counts.join(file_counts, "bucket").drop("bucket")


def bucket_split_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a layout in which no multi-device bucket holds more than 2% of the records."""
    return split_buckets(named_records(read_table(spark, data_dir, "device_stream")))

"""Ingest a stream of raw device records into bucket folders based on record content."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.jobs.base import Job
from tidegate.jobs.settings import StreamSettings, required
from tidegate.operators.decode import decode_with_sentinel
from tidegate.sources.formats import DEVICE_RECORD
from tidegate.storage.sized_writer import TARGET_FILE_BYTES
from tidegate.streaming.buckets import BucketSink, BucketSpec

# The `problem` value for records dropped because their name is null or missing.
NO_NAME = "no_name"


def decode_device_records(raw_df: DataFrame) -> DataFrame:
    """Decode all device records, adding `problem` and using the sentinel for unparseable ones."""
    decoded_df = decode_with_sentinel(raw_df, DEVICE_RECORD).drop("payload")
    return decoded_df.withColumn("problem", F.expr(f"nvl2(name, problem, '{NO_NAME}')"))


def named_records(raw_df: DataFrame) -> DataFrame:
    """Return the decoded device records to store: those with a non-null name."""
    return decode_device_records(raw_df).filter("name IS NOT NULL")


@dataclass(frozen=True, kw_only=True)
class BucketSettings(StreamSettings):
    """Settings for `BucketIngest`."""

    start_position: str = required()
    trigger_seconds: int = 5
    target_file_bytes: int = TARGET_FILE_BYTES


class BucketIngest(Job):
    """Writes device records to Parquet folders, bucketed by name or by a custom `rule`.

    A rule can reference the record's fields and envelope. Unparseable records and records dropped
    for a missing name are counted in each batch report and in the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: BucketSettings,
        rule: BucketSpec | None = None,
    ):
        super().__init__(spark, settings)
        self.buckets = BucketSink(
            spark,
            settings.path,
            DEVICE_RECORD.fields,
            self.flow.state_folder("buckets"),
            rule=rule,
            target_bytes=settings.target_file_bytes,
        )
        self.flow.route(self.buckets, takes=lambda problem: problem != NO_NAME)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_device_records(messages)

    def compact(self) -> list[str]:
        """Compact the small files written by micro-batches. Call only while the job is stopped."""
        return self.buckets.compact()

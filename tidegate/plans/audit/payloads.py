"""Data quality reports for topic and stream payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs.counters import DecodeQuality
from tidegate.jobs.settings import TopicSettings
from tidegate.operators import payload_audit
from tidegate.operators.decode import decode_timestamped
from tidegate.plans.common import for_each_source, job_paths
from tidegate.sources.datasets import (
    SOURCE_FORMATS,
    TOPIC_FORMATS,
    read_table,
    table_path,
)
from tidegate.sources.formats import AD_EVENT
from tidegate.storage.scratch import Workspace


def decode_quality_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad topic and count the messages that lenient decoding skips per arrival minute."""
    paths = job_paths(Workspace(spark, "decode_quality"), "counts")
    job = DecodeQuality(
        spark, TopicSettings(source=table_path(data_dir, "ad_topic"), **paths)
    )
    job.catch_up()
    return job.read()


def strict_decode_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where strict decoding would first fail in each partition of both topics."""
    return for_each_source(
        spark, data_dir, TOPIC_FORMATS, "topic", payload_audit.strict_stops
    )


def sentinel_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each shard that are stored, replaced by the sentinel or dropped."""
    return payload_audit.count_sentinel_outcomes(
        read_table(spark, data_dir, "device_stream")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by hour how often each schema field of both topics is missing, null or empty."""
    return for_each_source(
        spark, data_dir, TOPIC_FORMATS, "topic", payload_audit.field_states
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types that producers send with the declared schema."""
    report_fn = payload_audit.observed_fields
    return for_each_source(spark, data_dir, SOURCE_FORMATS, "source_name", report_fn)


def date_text_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure by hour how often an ad event's date string doesn't match its timestamp."""
    events_df = decode_timestamped(
        read_table(spark, data_dir, "ad_topic"), AD_EVENT.keeping("date")
    )
    return payload_audit.check_date_consistency(events_df)


def bad_payload_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the undecodable payloads of the ad topic and the device stream by cause and shape."""
    formats = {name: SOURCE_FORMATS[name] for name in ("ad_topic", "device_stream")}
    return for_each_source(
        spark, data_dir, formats, "source_name", payload_audit.payload_families
    )

"""Watermark, late data and clock skew reports for tuning delay settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators import delays, watermarks
from tidegate.operators.decode import decode, decode_timestamped
from tidegate.plans.common import for_each_source
from tidegate.sources.datasets import TOPIC_FORMATS, read_table
from tidegate.sources.formats import (
    AD_EVENT,
    DEVICE_EVENT,
    TOPIC_POSITION,
    MessageFormat,
)


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ad topic's watermark and late message count per minute."""
    return watermarks.watermark_by_minute(_read_ad_events(spark, data_dir))


def watermark_slowest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the slowest topic partition's watermark, with and without idle partitions."""
    return watermarks.slowest_watermark_by_minute(_read_ad_events(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ad messages that arrive behind their topic partition's watermark."""
    events_df = _read_ad_events(spark, data_dir, "uuid")
    return watermarks.find_late_messages(
        events_df.select(*TOPIC_POSITION.names, "uuid", "event_time")
    )


def commit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each minute partition's first commit time, row count at commit and reopen count."""
    return watermarks.compute_minute_commits(_read_ad_events(spark, data_dir))


def commit_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    delays_in_minutes: Sequence[int] = (1, 2, 5, 15, 60),
) -> DataFrame:
    """Compare commit delays by how many ad messages would arrive after their partition closed."""
    return watermarks.count_late_by_delay(
        _read_ad_events(spark, data_dir), delays_in_minutes
    )


def missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of minutes that have no partition and will therefore never be committed."""
    decoded_df = decode(read_table(spark, data_dir, "ad_topic"), AD_EVENT.keeping())
    return watermarks.find_empty_minutes(decoded_df)


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose clock skew advances the watermark or repeatedly reopens old partitions."""
    topic_df = read_table(spark, data_dir, "device_topic")
    events_df = decode_timestamped(topic_df, DEVICE_EVENT.keeping("deviceId"))
    return delays.compute_clock_skew(events_df, "deviceId", DEVICE_EVENT.time_field)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of event-to-arrival lag by topic and hour."""

    def compute_quantiles(df: DataFrame, fmt: MessageFormat) -> DataFrame:
        return delays.compute_lag_quantiles(
            decode_timestamped(df, fmt.keeping()), fmt.time_field
        )

    return for_each_source(spark, data_dir, TOPIC_FORMATS, "topic", compute_quantiles)


def _read_ad_events(spark: SparkSession, data_dir: str, *text_fields: str) -> DataFrame:
    return decode_timestamped(
        read_table(spark, data_dir, "ad_topic"), AD_EVENT.keeping(*text_fields)
    )

"""Delivery audits: consumer lag, offset gaps and topic-to-table reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators.offsets import compute_consumer_lag, find_missing_offsets
from tidegate.operators.reconcile import find_delivery_mismatches
from tidegate.plans.common import for_each_source
from tidegate.sources.datasets import TOPIC_FORMATS, read_ad_history, read_table
from tidegate.sources.formats import AD_EVENT


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag of each consumer group on each topic partition."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "group_offsets"), _read_topics(spark, data_dir)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing offset ranges per topic partition (data lost at the source, not in ingestion)."""
    return find_missing_offsets(_read_topics(spark, data_dir))


def reconcile_topic_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ad events that are missing or duplicated in the table, where it overlaps the topic."""
    mismatches_df = find_delivery_mismatches(
        read_table(spark, data_dir, "ad_topic"),
        read_ad_history(spark, data_dir),
        AD_EVENT,
        "uuid",
    )
    return mismatches_df.withColumnRenamed("timestamp", "timestamp_ms")


def _read_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return for_each_source(spark, data_dir, TOPIC_FORMATS, "topic", lambda df, _: df)

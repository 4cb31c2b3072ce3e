"""Expose topics as typed source tables for streaming SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.functions.time_layout import MINUTELY
from tidegate.jobs.catalog_source import CatalogSource, build_catalog_ingest
from tidegate.operators.decode import decode, decode_strict
from tidegate.plans.common import create_playback
from tidegate.sources.datasets import table_path
from tidegate.sources.file_logs import FileLog
from tidegate.sources.formats import AD_EVENT, DEVICE_EVENT, TOPIC_MESSAGE
from tidegate.sources.positions import StartPosition
from tidegate.storage.files import escape_glob
from tidegate.storage.scratch import Workspace
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.source_table import register_source_table, select_valid_events


def ad_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ad topic as a table that skips invalid messages, and return all its rows."""
    decoded = decode(_topic(spark, data_dir, "ad_topic"), AD_EVENT)
    return _select_all(
        Workspace(spark, "ad_source"), select_valid_events(decoded, AD_EVENT)
    )


def device_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the device topic as a table that fails on malformed messages; return its rows."""
    decoded = decode_strict(_topic(spark, data_dir, "device_topic"), DEVICE_EVENT)
    return _select_all(
        Workspace(spark, "device_source"), select_valid_events(decoded, DEVICE_EVENT)
    )


def reopen_catalog_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ad source and target table, then ingest in a new session using only their names.

    Return the row count, distinct uuid count and min/max timestamps per committed minute partition.
    """
    workspace = Workspace(spark, "catalog_source")
    topic = create_playback(workspace, data_dir, "ad_topic")
    source_name = f"{workspace.name}_source"
    CatalogSource(
        source=topic.path,
        consumer_group="ad_ingest",
        fields=AD_EVENT.fields.toDDL(),
        time_field=AD_EVENT.time_field,
    ).declare(spark, source_name)
    path = workspace.claim("table")
    table = PartitionedTable.declare(
        spark, workspace.name, path, AD_EVENT.fields, MINUTELY.keys
    )

    topic.deliver_rest()
    build_catalog_ingest(spark.newSession(), source_name, workspace.name).catch_up()
    workspace.discard(topic.path)
    by_minute = table.catalog.read().groupBy(*MINUTELY.keys)
    return by_minute.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("uuid").alias("n_uuids"),
        F.min("timestamp").alias("min_timestamp_ms"),
        F.max("timestamp").alias("max_timestamp_ms"),
    )


def _topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return FileLog(table_path(data_dir, name), TOPIC_MESSAGE).read(
        spark, StartPosition()
    )


def _select_all(workspace: Workspace, events: DataFrame) -> DataFrame:
    """Register a source table and read all available data from it with a streaming query."""
    register_source_table(events, workspace.name)
    stream = workspace.spark.sql(f"SELECT * FROM {workspace.name}")
    path = workspace.claim("result")
    writer = stream.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        path, checkpointLocation=workspace.claim("checkpoint")
    ).awaitTermination()
    return workspace.spark.read.schema(stream.schema).parquet(escape_glob(path))

"""Schemas and readers for datasets: directories with one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.sources.formats import (
    AD_EVENT,
    BIGINT,
    DEVICE_EVENT,
    DEVICE_RECORD,
    INSTANT,
    INT,
    STREAM_RECORD,
    TEXT,
    TOPIC_MESSAGE,
    struct_of,
)
from tidegate.storage.files import escape_glob

SCHEMAS = {
    "ad_topic": TOPIC_MESSAGE,
    "device_topic": TOPIC_MESSAGE,
    "device_stream": STREAM_RECORD,
    "group_offsets": struct_of(
        consumer_group=TEXT,
        topic=TEXT,
        topic_partition=BIGINT,
        next_offset=BIGINT,
        committed_at=INSTANT,
    ),
    "ad_log": struct_of(
        uuid=TEXT,
        date_text=TEXT,
        ad_type=INT,
        ad_type_name=TEXT,
        timestamp_ms=BIGINT,
        logday=TEXT,
        h=TEXT,
        m=TEXT,
        file_name=TEXT,
    ),
    "device_log": struct_of(
        device_id=TEXT, event_name=TEXT, ctime=BIGINT, logday=TEXT, h=TEXT
    ),
    "file_listing": struct_of(file_path=TEXT, size_bytes=BIGINT, modified_at=INSTANT),
    "catalog_partitions": struct_of(
        sink_name=TEXT, partition_name=TEXT, registered_at=INSTANT
    ),
}

TOPIC_FORMATS = {"ad_topic": AD_EVENT, "device_topic": DEVICE_EVENT}
SOURCE_FORMATS = TOPIC_FORMATS | {"device_stream": DEVICE_RECORD}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_ad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `ad_log` with the ad table's column names, plus each row's source file name."""
    return read_table(spark, data_dir, "ad_log").select(
        "uuid",
        F.col("date_text").alias("date"),
        "ad_type",
        "ad_type_name",
        F.col("timestamp_ms").alias("timestamp"),
        *map(_partition_value, ("logday", "h", "m")),
        "file_name",
    )


def read_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `device_log` with the device table's column names."""
    return read_table(spark, data_dir, "device_log").select(
        F.col("device_id").alias("deviceId"),
        F.col("event_name").alias("name"),
        "ctime",
        *map(_partition_value, ("logday", "h")),
    )


def _partition_value(name: str) -> Column:
    """Convert empty partition values to null, since partition paths can't distinguish them."""
    return F.nullif(name, F.lit("")).alias(name)

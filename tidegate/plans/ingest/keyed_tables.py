"""Load tables with one row per key from historical data, then upsert from a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate.functions.time_layout import HOURLY
from tidegate.jobs.upsert import DeviceUpsert, UpsertSettings
from tidegate.operators.decode import decode_timestamped
from tidegate.operators.merge import LAST_CHANGE, LOADED, KeyedTable
from tidegate.plans.common import job_paths
from tidegate.sources.datasets import (
    read_ad_history,
    read_device_history,
    read_table,
    table_path,
)
from tidegate.sources.formats import AD_EVENT, TEXT
from tidegate.storage.scratch import Workspace
from tidegate.storage.table import PartitionedTable


def upsert_device_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each device's latest report from history, upsert the topic, and return the table."""
    workspace = Workspace(spark, "latest_reports")
    settings = UpsertSettings(
        source=table_path(data_dir, "device_topic"),
        table=workspace.name,
        **job_paths(workspace, "table"),
    )
    job = DeviceUpsert(spark, settings)
    job.latest.load(read_device_history(spark, data_dir))
    job.catch_up()
    return job.latest.table.catalog.read()


def merge_ad_log_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ad topic into a table keyed by uuid; report which rows were inserted or updated."""
    workspace = Workspace(spark, "ads_by_uuid")
    schema = StructType([*AD_EVENT.fields]).add(LAST_CHANGE, TEXT)
    table = PartitionedTable(spark, workspace.claim("table"), schema, HOURLY.keys)
    target = KeyedTable(
        table, HOURLY, "uuid", "timestamp", ["ad_type", "ad_type_name", "date"]
    )
    target.load(read_ad_history(spark, data_dir))
    target.merge(decode_timestamped(read_table(spark, data_dir, "ad_topic"), AD_EVENT))
    return (
        table.read()
        .withColumnRenamed(LAST_CHANGE, "outcome")
        .replace(LOADED, "kept", "outcome")
        .select(*AD_EVENT.fields.names, *HOURLY.keys, "outcome")
    )

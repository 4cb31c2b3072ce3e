"""Upsert each device's latest report into a keyed table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.time_layout import DAILY
from tidegate.jobs.base import Job
from tidegate.jobs.settings import TopicSettings
from tidegate.operators.decode import decode
from tidegate.operators.merge import KeyedTable
from tidegate.sources.formats import DEVICE_EVENT
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.flow import has_no_problem
from tidegate.streaming.upsert import UpsertSink


def latest_reports_table(spark: SparkSession, name: str, path: str) -> KeyedTable:
    """Declare the table that holds the latest report per device, partitioned by report date."""
    table = PartitionedTable.declare(spark, name, path, DEVICE_EVENT.fields, DAILY.keys)
    return KeyedTable(
        table, DAILY, key="deviceId", time_field="ctime", tie_breakers=["name"]
    )


@dataclass(frozen=True, kw_only=True)
class UpsertSettings(TopicSettings):
    """Settings for `DeviceUpsert`."""

    table: str


class DeviceUpsert(Job):
    """Upsert device events into a table with one row per device. Backfill `latest` first."""

    def __init__(self, spark: SparkSession, settings: UpsertSettings):
        super().__init__(spark, settings)
        self.latest = latest_reports_table(spark, settings.table, settings.path)
        sink = UpsertSink(self.latest, self.flow.state_folder("table"))
        self.flow.route(sink, takes=has_no_problem)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages, DEVICE_EVENT).drop("msg_key", "payload")

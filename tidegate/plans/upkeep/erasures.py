"""Apply privacy erasure requests to scratch copies of the device data in both layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import run_together
from tidegate.functions.time_layout import HOURLY
from tidegate.jobs.bucket_ingest import BucketIngest
from tidegate.jobs.erasure import erase_from_buckets, erase_from_table
from tidegate.operators.decode import decode
from tidegate.plans.common import bucket_settings
from tidegate.sources.datasets import read_device_history, read_table, table_path
from tidegate.sources.formats import DEVICE_EVENT
from tidegate.storage.scratch import Workspace, materialize
from tidegate.storage.table import PartitionedTable


def erase_devices(
    spark: SparkSession, data_dir: str, request: str = "power_off"
) -> DataFrame:
    """Erase the devices that sent a `request` report from the hourly table and the name buckets.

    Return each partition's row counts before and after, and its remaining distinct device count.
    """
    workspace = Workspace(spark, "erase")
    reports = decode(read_table(spark, data_dir, "device_topic"), DEVICE_EVENT)
    device_ids = materialize(
        reports.filter(F.col("name") == request).select("deviceId")
    )

    def erase_from_hourly_table() -> DataFrame:
        table = PartitionedTable(
            spark, workspace.claim("hours"), DEVICE_EVENT.fields, HOURLY.keys
        )
        table.append(read_device_history(spark, data_dir))
        counts_before = materialize(table.read().groupBy(*table.keys).count())
        erase_from_table(table, "deviceId", device_ids)
        return _reconcile_counts("hour", counts_before, table.read())

    def erase_from_name_buckets() -> DataFrame:
        job = BucketIngest(
            spark, bucket_settings(workspace, table_path(data_dir, "device_stream"))
        )
        job.catch_up()
        counts_before = materialize(job.buckets.read().groupBy("name").count())
        erase_from_buckets(job.buckets, "deviceId", device_ids)
        return _reconcile_counts("name", counts_before, job.buckets.read())

    by_hour, by_name = run_together(
        spark, erase_from_hourly_table, erase_from_name_buckets
    )
    return by_hour.unionByName(by_name, allowMissingColumns=True).select(
        "layout", *HOURLY.keys, "name", "rows_before", "rows_after", "devices_after"
    )


def _reconcile_counts(
    layout: str, counts_before: DataFrame, remaining_df: DataFrame
) -> DataFrame:
    """Return each partition's pre-erasure `count` with its remaining row and device counts."""
    combined_df = remaining_df.unionByName(counts_before, allowMissingColumns=True)
    return combined_df.groupBy(
        F.lit(layout).alias("layout"), *counts_before.drop("count").columns
    ).agg(
        F.max("count").alias("rows_before"),
        F.count_if(F.isnull("count")).alias("rows_after"),
        F.count_distinct("deviceId").alias("devices_after"),
    )

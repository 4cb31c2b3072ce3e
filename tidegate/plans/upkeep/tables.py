"""Table maintenance plans, each run on a scratch copy of the historical ad or device data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.functions.time_layout import HOURLY, MINUTELY, TimeLayout
from tidegate.operators import maintenance
from tidegate.operators.decode import decode_timestamped
from tidegate.plans.common import compare_row_counts, flag_partitions
from tidegate.sources.datasets import read_ad_history, read_device_history, read_table
from tidegate.sources.formats import AD_EVENT, DEVICE_EVENT, TEXT
from tidegate.storage.scratch import Workspace, materialize
from tidegate.storage.table import PartitionedTable


def compact_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ad table's small files in place and summarize each partition before and after."""
    table = _folders(Workspace(spark, "compaction"), AD_EVENT.fields, MINUTELY)
    maintenance.restore_files(table, read_ad_history(spark, data_dir), "file_name")
    files_before = materialize(
        table.file_summary().selectExpr(*table.keys, "n_files AS files_before")
    )
    maintenance.compact(table)
    return (
        table.read_with_files()
        .unionByName(files_before, allowMissingColumns=True)
        .groupBy(*table.keys)
        .agg(
            F.max("files_before").alias("files_before"),
            F.count("row_index").alias("n_rows"),
            F.count_distinct("uuid").alias("n_uuids"),
            F.min("timestamp").alias("min_timestamp_ms"),
            F.max("timestamp").alias("max_timestamp_ms"),
            F.expr("count_if(row_index = 0) AS files_after"),
        )
    )


def coarsen_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the minute-partitioned ad table into hourly partitions and return the new table."""
    workspace = Workspace(spark, "coarsen")
    by_minute = _folders(workspace, AD_EVENT.fields, MINUTELY)
    by_minute.append(read_ad_history(spark, data_dir))
    by_hour = _declare_catalog_table(
        workspace, StructType([*AD_EVENT.fields]).add("m", TEXT), HOURLY
    )
    maintenance.coarsen_partitions(by_minute, by_hour)
    return by_hour.catalog.read().select(by_minute.schema.names)


def pruned_range_read(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-10-20 22:00",
    end: str = "2024-10-21 02:00",
) -> DataFrame:
    """Read a range of hours from the device table using partition pruning."""
    table = _folders(Workspace(spark, "range_read"), DEVICE_EVENT.fields, HOURLY)
    table.append(read_device_history(spark, data_dir))
    return maintenance.read_range(table, HOURLY, start, end)


def register_existing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register existing minute partitions in the catalog; count visible rows before and after."""
    workspace = Workspace(spark, "register")
    on_disk = _folders(workspace, AD_EVENT.fields, MINUTELY)
    on_disk.append(read_ad_history(spark, data_dir))

    table = PartitionedTable.declare(
        spark, workspace.name, on_disk.path, on_disk.columns, on_disk.keys
    )
    counts_before = materialize(table.catalog.read().groupBy(*table.keys).count())
    maintenance.register_valid_partitions(table, MINUTELY)
    count_inputs = {
        "rows_on_disk": table.read(),
        "visible_before": counts_before,
        "visible_after": table.catalog.read(),
    }
    counts = compare_row_counts(table.keys, **count_inputs)
    return counts.select(
        *table.keys, MINUTELY.start().alias("partition_time"), *count_inputs
    )


def repair_misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move ad rows to the partition matching their event time and count the moved rows."""
    workspace = Workspace(spark, "refile")
    table = _folders(workspace, AD_EVENT.fields, MINUTELY)
    table.append(read_ad_history(spark, data_dir))
    return maintenance.relocate_misplaced_rows(
        table, MINUTELY, AD_EVENT.time_field, workspace.claim("quarantine")
    )


def backfill_overwrite(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-10-27 22:00",
    end: str = "2024-10-27 23:00",
) -> DataFrame:
    """Backfill an ad table time range from the topic; count rows per partition before and after."""
    table = _declare_catalog_table(
        Workspace(spark, "backfill"), AD_EVENT.fields, MINUTELY
    )
    table.append(read_ad_history(spark, data_dir))
    counts_before = materialize(table.read().groupBy(*table.keys).count())
    events = decode_timestamped(read_table(spark, data_dir, "ad_topic"), AD_EVENT)
    maintenance.backfill(table, MINUTELY, events, start, end)
    counts = compare_row_counts(
        table.keys, rows_before=counts_before, rows_after=table.catalog.read()
    )
    return counts.withColumn("is_replaced", MINUTELY.starts_within(start, end))


def expire_partitions(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-10-20 12:00:00"
) -> DataFrame:
    """Drop device partitions ending at or before `cutoff` and report the action per partition."""
    table = _declare_catalog_table(
        Workspace(spark, "retention"), DEVICE_EVENT.fields, HOURLY
    )
    table.append(read_device_history(spark, data_dir))
    counts_before = materialize(table.read().groupBy(*table.keys).count())
    expired = maintenance.drop_expired_partitions(table, HOURLY, cutoff)
    counts = compare_row_counts(
        table.keys, rows_before=counts_before, rows_after=table.read()
    )
    action = F.when(HOURLY.start().isNull(), "review").when(
        F.col("has_expired"), "dropped"
    )
    return flag_partitions(counts, table.keys, expired, "has_expired").select(
        *table.keys,
        action.otherwise("kept").alias("action"),
        "rows_before",
        "rows_after",
    )


def _folders(
    workspace: Workspace, columns: StructType, layout: TimeLayout
) -> PartitionedTable:
    return PartitionedTable(
        workspace.spark, workspace.claim("folders"), columns, layout.keys
    )


def _declare_catalog_table(
    workspace: Workspace, columns: StructType, layout: TimeLayout
) -> PartitionedTable:
    path = workspace.claim("table")
    return PartitionedTable.declare(
        workspace.spark, workspace.name, path, columns, layout.keys
    )

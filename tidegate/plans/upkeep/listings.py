"""Read-only maintenance plans and reports derived from a storage listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators import listing
from tidegate.sources.datasets import read_table


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan which files in each directory to compact into files of up to 128 MiB."""
    return listing.plan_compaction_groups(read_table(spark, data_dir, "file_listing"))


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report small-file statistics and potential compaction savings for each sink."""
    return listing.small_files_by_sink(read_table(spark, data_dir, "file_listing"))


def catalog_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare storage with the catalog, and list the minute partitions to add, drop or review."""
    registered = read_table(spark, data_dir, "catalog_partitions")
    return listing.plan_catalog_actions(
        read_table(spark, data_dir, "file_listing"), registered
    )


def success_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every closed hourly partition has a success marker no older than its data."""
    return listing.check_success_markers(read_table(spark, data_dir, "file_listing"))


def abandoned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List in-progress and temporary files orphaned by crashed writers."""
    return listing.find_orphan_files(read_table(spark, data_dir, "file_listing"))

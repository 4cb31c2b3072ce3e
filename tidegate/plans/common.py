"""Shared plan helpers for configuring jobs and tables in a workspace and building reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.execution import create_lookup_df
from tidegate.jobs.bucket_ingest import BucketSettings
from tidegate.jobs.table_ingest import AdLogSettings, DeviceHourlySettings
from tidegate.sources.datasets import read_table
from tidegate.sources.formats import MessageFormat
from tidegate.sources.playback import Playback
from tidegate.sources.positions import TRIM_HORIZON
from tidegate.storage.partitions import key_fields, parse_partition_name
from tidegate.storage.scratch import Workspace


def job_paths(workspace: Workspace, name: str) -> dict[str, str]:
    """Allocate the `path` and `checkpoint` locations for a new job."""
    return {
        "path": workspace.claim(name),
        "checkpoint": workspace.claim(f"{name}_checkpoint"),
    }


def table_options(workspace: Workspace, name: str) -> dict[str, str]:
    """Build the names and paths for a new job that ingests into a time-partitioned table."""
    return {
        "consumer_group": f"{name}_ingest",
        "catalog": workspace.spark.catalog.currentCatalog(),
        "database": workspace.spark.catalog.currentDatabase(),
        "table": f"{workspace.name}_{name}",
        "quarantine_path": workspace.claim(f"{name}_quarantine"),
        **job_paths(workspace, f"{name}_table"),
    }


def ad_settings(workspace: Workspace, source: str, **overrides: Any) -> AdLogSettings:
    """Build settings for a new job that ingests ad events into minute partitions."""
    return AdLogSettings(source=source, **table_options(workspace, "ad") | overrides)


def device_settings(
    workspace: Workspace, source: str, **overrides: Any
) -> DeviceHourlySettings:
    """Build settings for a new job that ingests device events into hourly partitions."""
    return DeviceHourlySettings(
        source=source, **table_options(workspace, "device") | overrides
    )


def bucket_settings(
    workspace: Workspace, source: str, **overrides: Any
) -> BucketSettings:
    """Build settings for a new job that ingests records into name buckets."""
    defaults = {"start_position": TRIM_HORIZON, **job_paths(workspace, "buckets")}
    return BucketSettings(source=source, **defaults | overrides)


def create_playback(workspace: Workspace, data_dir: str, name: str) -> Playback:
    """Create an empty live log for replaying the recorded source `name`."""
    return Playback(read_table(workspace.spark, data_dir, name), workspace.claim(name))


def compare_row_counts(keys: Sequence[str], **named_dfs: DataFrame) -> DataFrame:
    """Count rows per key in each named DataFrame, treating null as a regular key value.

    A DataFrame with a `count` column is treated as pre-aggregated.
    """
    tagged_dfs = [
        df.select(*keys, F.lit(name), "count" if "count" in df.columns else F.lit(1))
        for name, df in named_dfs.items()
    ]
    counts = [
        F.expr(f"bigint(sum(if(side = '{name}', n, 0))) AS {name}")
        for name in named_dfs
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .toDF(*keys, "side", "n")
        .groupBy(*keys)
        .agg(*counts)
    )


def count_rows_and_devices(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `n_rows`, the distinct device count `n_devices`, and any `extra_aggs` per key."""
    device_count = F.count_distinct("deviceId").alias("n_devices")
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), device_count, *extra_aggs
    )


def flag_partitions(
    report_df: DataFrame, keys: Sequence[str], partitions: Iterable[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's partition is in `partitions`."""
    values = [tuple(parse_partition_name(name).values()) for name in partitions]
    lookup_df = create_lookup_df(
        report_df.sparkSession, values, StructType(key_fields(keys))
    )
    lookup_df = lookup_df.select(F.struct(*keys).alias(flag_col))
    joined_df = report_df.join(lookup_df, F.struct(*keys) == F.col(flag_col), "left")
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))


def for_each_source(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, MessageFormat],
    source_col: str,
    report_fn: Callable[[DataFrame, MessageFormat], DataFrame],
) -> DataFrame:
    """Union the output of `report_fn` for each source, with the source name first as `source_col`."""
    reports = [
        report_fn(read_table(spark, data_dir, name), fmt).select(
            F.lit(name).alias(source_col), "*"
        )
        for name, fmt in formats.items()
    ]
    return reduce(DataFrame.unionByName, reports)

"""Audits and maintenance plans built from a storage listing with one row per file.

A *data file* has no path segment that starts with `.` or `_`. The latest modification time in the
listing is used as the current time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions.clock import HOUR, WATERMARK_DELAY_SECONDS
from tidegate.functions.paths import (
    strip_sink_prefix,
    get_file_name,
    get_parent_folder,
    is_hidden,
    get_sink_name,
    parse_partition_values,
)
from tidegate.functions.time_layout import HOURLY, MINUTELY, TimeLayout
from tidegate.operators.running import compute_lower_median
from tidegate.operators.segments import RollRule, number_segments
from tidegate.operators.spread import salted_join
from tidegate.storage.sized_writer import TARGET_FILE_BYTES
from tidegate.storage.table import SUCCESS_MARKER


def _filter_data_files(listing: DataFrame) -> DataFrame:
    return listing.filter(~is_hidden("file_path")).withColumn(
        "folder", get_parent_folder("file_path")
    )


def _seconds_since(timestamp: Column | str, listing: DataFrame) -> Column:
    now = listing.agg(F.max(F.unix_micros("modified_at"))).scalar()
    elapsed_micros = now - F.unix_micros(timestamp)
    return F.call_function("div", elapsed_micros, F.lit(1_000_000))


def _with_partition_end(
    folders: DataFrame, partition_name: Column | str, layout: TimeLayout
) -> DataFrame:
    """Add `ends_at`, which is null unless `partition_name` exactly matches a valid partition."""
    parsed_df = folders.withColumns(parse_partition_values(partition_name, layout.keys))
    return parsed_df.withColumn("ends_at", layout.end())


def plan_compaction_groups(
    listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Bin-pack each folder's data files, oldest first, into groups of at most the target size.

    A new group starts when the next file would not fit, so only a single-file group can exceed the
    target. Ties on modification time are broken by path.
    """
    group_aggs = {"group_files": F.count("*"), "group_bytes": F.sum("size_bytes")}
    numbered_df = number_segments(
        _filter_data_files(listing),
        ["folder"],
        ["modified_at", "file_path"],
        RollRule(target_bytes),
        size="size_bytes",
        totals=group_aggs,
    )
    return numbered_df.selectExpr(
        "file_path",
        "folder",
        "segment_no AS group_no",
        *group_aggs,
        "group_files > 1 AS needs_merge",
    )


def small_files_by_sink(
    listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return data file counts and small-file statistics for each sink.

    A file is small if it is under half the target size. `ideal_files` is the file count if every
    folder were compacted to the target size, and `worst_folder` is the folder with the most files.
    """
    files_df = _filter_data_files(listing).withColumn(
        "sink_name", get_sink_name("file_path")
    )
    folder_stats = files_df.groupBy("sink_name", "folder").agg(
        F.count("*").alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
        F.count_if(F.col("size_bytes") < (target_bytes + 1) // 2).alias("n_small"),
    )
    ideal_files = F.expr(f"greatest((n_bytes - 1) div {target_bytes} + 1, 1)")
    sink_stats = folder_stats.groupBy("sink_name").agg(
        F.count("*").alias("n_folders"),
        F.sum("n_files").alias("n_files"),
        F.sum("n_bytes").alias("total_bytes"),
        F.sum("n_small").alias("n_small"),
        F.sum(ideal_files).alias("ideal_files"),
        F.min(F.struct(-F.col("n_files"), "folder"))["folder"].alias("worst_folder"),
    )
    return sink_stats.join(
        compute_lower_median(files_df, ["sink_name"], "size_bytes"), "sink_name"
    ).select(
        "sink_name",
        "n_folders",
        "n_files",
        "total_bytes",
        "n_small",
        F.col("median").alias("median_bytes"),
        "ideal_files",
        "worst_folder",
    )


def plan_catalog_actions(
    listing: DataFrame, registered_partitions: DataFrame
) -> DataFrame:
    """Return the minute partitions to `add` to the catalog, `drop` from it, or `review`.

    An unregistered partition is added if it has data, represents a valid minute and is closed. A
    registered partition is dropped if it has no data, and flagged for review if it has data but
    does not represent a valid minute.
    """
    join_keys = ["sink_name", "partition_name"]
    stored_partitions = (
        _filter_data_files(listing)
        .groupBy(
            get_sink_name("folder").alias("sink_name"),
            strip_sink_prefix("folder").alias("partition_name"),
        )
        .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
    )
    joined_df = stored_partitions.join(registered_partitions, join_keys, "full")
    is_registered = F.isnotnull("registered_at")
    is_valid = F.isnotnull("ends_at")
    is_closed = _seconds_since("ends_at", listing) >= WATERMARK_DELAY_SECONDS
    action = (
        F.when(F.isnull("n_files"), "drop")
        .when(is_registered & ~is_valid, "review")
        .when(~is_registered & is_closed, "add")
    )
    return (
        _with_partition_end(joined_df, "partition_name", MINUTELY)
        .select(*join_keys, action.alias("action"), "n_files", "n_bytes")
        .filter("action IS NOT NULL")
        .fillna(0)
    )


def check_success_markers(listing: DataFrame) -> DataFrame:
    """Check that each hourly folder has a success marker at least as recent as its data.

    `status` is `empty` without data files, `stale` if the marker predates them, and `ok` if it
    doesn't. Without a marker it is `missing` once the hour is closed, and `open` until then.
    """
    is_data = ~is_hidden("file_path")
    is_marker = get_file_name("file_path") == SUCCESS_MARKER
    folder_stats = listing.groupBy(get_parent_folder("file_path").alias("folder")).agg(
        F.count_if(is_data).alias("n_files"),
        F.max(F.when(is_data, F.col("modified_at"))).alias("last_data_at"),
        F.max(F.when(is_marker, F.col("modified_at"))).alias("marker_at"),
    )
    status = (
        F.when(F.col("n_files") == 0, "empty")
        .when(F.col("marker_at") < F.col("last_data_at"), "stale")
        .when(F.isnotnull("marker_at"), "ok")
        .when(_seconds_since("ends_at", listing) >= WATERMARK_DELAY_SECONDS, "missing")
        .otherwise("open")
    )
    hourly_df = _with_partition_end(
        folder_stats, strip_sink_prefix("folder"), HOURLY
    ).filter("ends_at IS NOT NULL")
    return hourly_df.select(*folder_stats.columns, status.alias("status"))


def find_orphan_files(listing: DataFrame, min_age_seconds: int = HOUR) -> DataFrame:
    """Find hidden files, excluding success markers, that are too old to belong to an active writer.

    `folder_has_data` indicates whether the same folder contains a data file.
    """
    orphan_files = (
        listing.filter(
            is_hidden("file_path") & (get_file_name("file_path") != SUCCESS_MARKER)
        )
        .withColumn("age_seconds", _seconds_since("modified_at", listing))
        .filter(F.col("age_seconds") > min_age_seconds)
        .withColumn("folder", get_parent_folder("file_path"))
    )
    data_folders = (
        _filter_data_files(listing)
        .select("folder", F.lit(True).alias("has_data"))
        .distinct()
    )
    return salted_join(orphan_files, data_folders, ["folder"], ["file_path"]).select(
        "file_path",
        get_sink_name("file_path").alias("sink_name"),
        "size_bytes",
        "age_seconds",
        F.isnotnull("has_data").alias("folder_has_data"),
    )

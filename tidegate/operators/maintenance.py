"""Table maintenance jobs.

Each job is idempotent, touches only the affected partitions, and first completes any interrupted
run. Stop ingestion into a table while a job is modifying it.
"""

from __future__ import annotations

from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegate.execution import cached, parallelism, run_together
from tidegate.functions.clock import event_time, parse_utc_datetime
from tidegate.functions.time_layout import TimeLayout
from tidegate.operators.decode import event_time_error_reason
from tidegate.storage.partitions import (
    get_row_partition,
    collect_partitions,
    sum_by_partition,
)
from tidegate.storage.scratch import file_writer, materialize
from tidegate.storage.table import PartitionedTable, TableEdit

TimestampLike = str | datetime


def restore_files(table: PartitionedTable, df: DataFrame, file_name_col: str) -> None:
    """Populate a new table with one file per partition and distinct value of `file_name_col`."""
    df = df.withColumn("_file", F.struct(*table.keys, file_name_col))
    partition_window = Window.partitionBy(
        *(f"_file.{key}" for key in table.keys)
    ).orderBy("_file")
    files_df = materialize(
        df.select("_file")
        .distinct()
        .withColumn("_number", F.row_number().over(partition_window))
    )
    n_tasks = max(
        files_df.agg(F.max("_number")).first()[0] or 0, parallelism(table.spark)
    )
    task_id = F.pmod(F.hash(*table.keys) % n_tasks + F.col("_number"), F.lit(n_tasks))
    assigned_df = df.join(files_df, "_file").select(
        *table.schema.names, task_id.alias("_task")
    )
    repartitioned_df = assigned_df.repartitionById(n_tasks, "_task").drop("_task")
    file_writer(repartitioned_df).partitionBy(*table.keys).parquet(table.path)


def compact(table: PartitionedTable, partitions_per_commit: int = 2000) -> list[str]:
    """Compact each partition that has multiple small files, and return those partitions.

    Full-size files are left untouched, except in versioned tables, where a new version contains the
    whole partition. Commits are batched to limit staging space and the work lost on interruption.
    """
    edit = TableEdit(table)
    fragmented_partitions = table.file_summary().filter("n_small > 1").collect()
    for batch in batched(fragmented_partitions, partitions_per_commit):
        full_rewrites = [
            row for row in batch if row.n_small == row.n_files or table.is_versioned
        ]
        full_rewrite_sizes = sum_by_partition(full_rewrites, table.keys, "n_bytes")
        partial_rewrites = {
            get_row_partition(row, table.keys) for row in batch
        }.difference(full_rewrite_sizes)
        change = table.stage_append(
            table.read(full_rewrite_sizes),
            table.stored_files(partial_rewrites),
            raw_bytes={},
            stored_bytes=full_rewrite_sizes,
            replacing=full_rewrite_sizes,
        )
        edit.commit(change | {"register": False})
    return sorted(get_row_partition(row, table.keys) for row in fragmented_partitions)


def coarsen_partitions(source: PartitionedTable, target: PartitionedTable) -> None:
    """Rewrite `source` into `target`, whose partition keys are a prefix of the source's."""
    edit = TableEdit(target)
    partition_sizes = sum_by_partition(
        source.file_summary().collect(), target.keys, "n_bytes"
    )
    edit.commit(
        target.stage(
            source.read(), replacing=partition_sizes, stored_bytes=partition_sizes
        )
    )


def read_range(
    table: PartitionedTable,
    layout: TimeLayout,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Read the partitions that start in a time range, without listing or opening other files."""
    return table.read(table.partitions(layout.starts_within(start, end)))


def register_valid_partitions(table: PartitionedTable, layout: TimeLayout) -> list[str]:
    """Register all stored partitions with valid time values in the catalog, and return them."""
    valid_partitions = table.partitions(layout.start().isNotNull())
    table.register(valid_partitions)
    return valid_partitions


def drop_expired_partitions(
    table: PartitionedTable, layout: TimeLayout, cutoff: TimestampLike
) -> list[str]:
    """Drop the partitions that end at or before a cutoff, and return them.

    They are removed from the catalog and the table's folders. Files written by this run are
    deleted; others are moved to the table's `_retired` folder for a storage lifecycle rule to delete.
    """
    TableEdit(table)
    is_expired = layout.end() <= parse_utc_datetime(cutoff)
    expired_partitions = sorted(
        table.partitions(is_expired) + table.dangling(is_expired)
    )
    table.drop(expired_partitions)
    return expired_partitions


def backfill(
    table: PartitionedTable,
    layout: TimeLayout,
    events: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
) -> None:
    """Overwrite the partitions that start in a time range with their events, by `event_time`."""
    edit = TableEdit(table)
    in_range = layout.starts_within(start, end)
    in_range_df = events.withColumns(layout.values("event_time")).filter(in_range)
    with cached(in_range_df.select(table.schema.names)) as backfill_df:
        edit.commit(table.stage(backfill_df, replacing=table.partitions(in_range)))
    table.drop(table.dangling(in_range))


def relocate_misplaced_rows(
    table: PartitionedTable, layout: TimeLayout, time_field: str, quarantine_path: str
) -> DataFrame:
    """Move each row to its event-time partition, or quarantine it if it has no valid event time.

    Returns the number of rows moved per source and destination partition. The destination columns
    are prefixed with `new_` and are null for quarantined rows. Source partitions are rewritten;
    partitions that only receive rows are appended to.
    """
    quarantine = PartitionedTable(
        table.spark, quarantine_path, table.schema, ["reason"]
    )
    edit = TableEdit(table, quarantine)
    expected_values = layout.values(event_time(time_field))
    new_keys = [f"new_{key}" for key in table.keys]
    in_correct_partition = F.expr(
        " AND ".join(f"coalesce({key} = new_{key}, false)" for key in table.keys)
    )
    move_counts = materialize(
        table.read()
        .groupBy(
            *table.keys,
            *(expected_values[key].alias(f"new_{key}") for key in table.keys),
        )
        .agg(F.count("*").alias("n_rows"))
        .filter(~in_correct_partition)
    )
    if source_partitions := collect_partitions(move_counts, table.keys):
        source_df = table.read(source_partitions).withColumn(
            "reason", event_time_error_reason(time_field)
        )
        valid_df = source_df.filter("reason IS NULL")
        invalid_df = source_df.filter("reason IS NOT NULL")
        changes = run_together(
            table.spark,
            lambda: table.stage(
                valid_df.withColumns(expected_values), replacing=source_partitions
            ),
            lambda: quarantine.stage(invalid_df),
        )
        edit.commit(*changes)
    return move_counts.select(*table.keys, *new_keys, "n_rows")

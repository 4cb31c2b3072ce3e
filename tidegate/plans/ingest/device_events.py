"""Ingest the device topic into hourly partitions with success markers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.functions.clock import event_time
from tidegate.functions.time_layout import HOURLY
from tidegate.jobs.backlog import drain_backlog
from tidegate.jobs.generated import GeneratedIngest, GeneratedSettings
from tidegate.jobs.table_ingest import FUTURE_REASON, DeviceHourlyIngest
from tidegate.plans.common import (
    compare_row_counts,
    device_settings,
    flag_partitions,
    job_paths,
    create_playback,
    count_rows_and_devices,
)
from tidegate.sources.datasets import read_device_history, read_table, table_path
from tidegate.sources.formats import DEVICE_EVENT
from tidegate.storage.scratch import Workspace, materialize
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.flow import BatchReport

HOUR_KEYS = list(HOURLY.keys)


class InjectedFailure(RuntimeError):
    """A failure raised deliberately to test crash recovery."""


def ingest_device_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the device topic with strict decoding and return rows from committed partitions."""
    workspace = Workspace(spark, "device_hourly")
    job = DeviceHourlyIngest(
        spark, device_settings(workspace, table_path(data_dir, "device_topic"))
    )
    job.catch_up()
    return job.table.read(job.table.marked())


def recover_device_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the hourly ingest twice, restart it, and summarize the committed partitions.

    The first crash occurs after a batch is written but before its progress is recorded. The second
    occurs after a partition's files are written but before its success marker is.
    """
    workspace = Workspace(spark, "recovery")
    topic = create_playback(workspace, data_dir, "device_topic")
    settings = device_settings(workspace, topic.path)

    def inject_failure(_: BatchReport | Sequence[str]) -> None:
        raise InjectedFailure("the recovery drill breaks off the job here")

    for stage in topic.in_stages(2):
        job = DeviceHourlyIngest(spark, settings)
        (job.flow.observers if stage == 1 else job.sink.policies).insert(
            0, inject_failure
        )
        with suppress(InjectedFailure):
            job.catch_up()
    job = DeviceHourlyIngest(spark, settings)
    job.catch_up()
    workspace.discard(topic.path)
    ctime_bounds = [
        F.min("ctime").alias("min_ctime"),
        F.max("ctime").alias("max_ctime"),
    ]
    return count_rows_and_devices(
        job.table.read(job.table.marked()), HOUR_KEYS, *ctime_bounds
    )


def late_republish_hourly(
    spark: SparkSession, data_dir: str, first_stage_until: str = "2024-10-27 00:00:00"
) -> DataFrame:
    """Ingest in two stages and report whether each partition was republished due to late data."""
    workspace = Workspace(spark, "late_rows")
    topic = create_playback(workspace, data_dir, "device_topic")
    job = _create_lenient_ingest(workspace, topic.path)

    topic.deliver_before(first_stage_until)
    job.catch_up()
    first_counts = materialize(
        job.table.read(job.table.marked()).groupBy(HOUR_KEYS).count()
    )

    topic.deliver_rest()
    job.catch_up()
    workspace.discard(topic.path)
    final_df = job.table.read(job.table.marked())
    outcome = (
        F.when(F.col("rows_final") == 0, "open")
        .when(F.col("rows_first") == 0, "new")
        .when(F.col("rows_final") > F.col("rows_first"), "republished")
        .otherwise("untouched")
    )
    counts = compare_row_counts(
        HOUR_KEYS,
        rows_first=first_counts,
        rows_final=final_df,
        held=job.sink.open_rows(),
    )
    return counts.drop("held").withColumn("outcome", outcome)


def read_during_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a query keeps a consistent snapshot while its partitions are republished.

    A query lists a versioned table's files after half of the topic is ingested, but reads them
    only after the rest is published. For each hour, `rows_in_old_read` must equal `rows_before`,
    while a new query sees `rows_after`.
    """
    workspace = Workspace(spark, "versions")
    topic = create_playback(workspace, data_dir, "device_topic")
    job = _create_lenient_ingest(workspace, topic.path, versioned=True)
    stages = topic.in_stages(2)

    next(stages)
    job.catch_up()
    snapshot_df = job.table.read()
    old_files = job.table.stored_files(job.table.partitions())
    counts_before = materialize(job.table.catalog.read().groupBy(HOUR_KEYS).count())

    next(stages)
    job.catch_up()
    workspace.discard(topic.path)
    counts = compare_row_counts(
        HOUR_KEYS,
        rows_before=counts_before,
        rows_in_old_read=snapshot_df,
        rows_after=job.table.catalog.read(),
    )
    new_files = job.table.stored_files(old_files)
    republished = [hour for hour in old_files if old_files[hour] != new_files[hour]]
    return flag_partitions(counts, HOUR_KEYS, republished, "was_republished")


def drain_open_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the hourly ingest at final shutdown; report stats and commit trigger per partition."""
    job = _create_lenient_ingest(
        Workspace(spark, "drain"), table_path(data_dir, "device_topic")
    )
    job.catch_up()
    drained_partitions = job.drain()
    hourly_stats = (
        job.table.read(job.table.marked())
        .groupBy(HOUR_KEYS)
        .agg(
            HOURLY.start().alias("partition_time"),
            F.count("*").alias("n_rows"),
            F.max(event_time("ctime")).alias("max_event_time"),
        )
    )
    return flag_partitions(
        hourly_stats, HOUR_KEYS, drained_partitions, "was_drained"
    ).select(
        *hourly_stats.columns,
        F.expr("if(was_drained, 'drain', 'watermark') AS committed_by"),
    )


def ingest_guarded_watermark(
    spark: SparkSession, data_dir: str, max_lead_seconds: int = 60
) -> DataFrame:
    """Quarantine future-dated messages on ingest; count stored and quarantined rows per hour."""
    job = _create_lenient_ingest(
        Workspace(spark, "guarded"),
        table_path(data_dir, "device_topic"),
        max_clock_lead_seconds=max_lead_seconds,
    )
    job.catch_up()
    future_messages = job.quarantine.read().filter(F.col("reason") == FUTURE_REASON)
    counts = compare_row_counts(
        HOUR_KEYS,
        n_stored=job.sink.landed_rows(),
        n_quarantined=future_messages.withColumns(HOURLY.values("event_time")),
    )
    return flag_partitions(counts, HOUR_KEYS, job.table.marked(), "is_committed")


def ingest_slowest_watermark(
    spark: SparkSession, data_dir: str, idle_hours: int = 6
) -> DataFrame:
    """Run the hourly ingest, committing on the minimum watermark across active topic partitions."""
    job = _create_lenient_ingest(
        Workspace(spark, "slowest"),
        table_path(data_dir, "device_topic"),
        follow_slowest=True,
        idle_seconds=idle_hours * HOURLY.seconds,
    )
    job.catch_up()
    counts = compare_row_counts(HOUR_KEYS, n_rows=job.sink.landed_rows())
    return flag_partitions(counts, HOUR_KEYS, job.table.marked(), "is_committed")


def ingest_local_zone(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Run the hourly ingest in a local time zone; an hour repeated by DST closes only once."""
    workspace = Workspace(spark, "local_zone")
    job = _create_lenient_ingest(
        workspace, table_path(data_dir, "device_topic"), zone=zone
    )
    job.catch_up()
    hourly_stats = (
        job.sink.landed_rows()
        .groupBy(HOUR_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(event_time("ctime")).alias("first_event"),
            F.max(event_time("ctime")).alias("last_event"),
            job.layout.end().alias("closes_at"),
        )
    )
    return flag_partitions(hourly_stats, HOUR_KEYS, job.table.marked(), "is_committed")


def ingest_into_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a table with historical data and count rows per hour before and after."""
    workspace = Workspace(spark, "existing")
    settings = device_settings(
        workspace, table_path(data_dir, "device_topic"), on_bad_message="skip"
    )
    existing_table = PartitionedTable.declare(
        spark, settings.table_name(), settings.path, DEVICE_EVENT.fields, HOUR_KEYS
    )
    existing_table.append(read_device_history(spark, data_dir))
    counts_before = materialize(existing_table.read().groupBy(HOUR_KEYS).count())

    job = DeviceHourlyIngest(spark, settings)
    job.catch_up()
    return compare_row_counts(
        HOUR_KEYS, rows_before=counts_before, rows_after=job.table.read()
    )


def ingest_two_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one read to the hourly table and the name buckets, and summarize each partition."""
    workspace = Workspace(spark, "two_layouts")
    job = _create_lenient_ingest(
        workspace,
        table_path(data_dir, "device_topic"),
        bucket_path=workspace.claim("buckets"),
    )
    job.catch_up()
    job.drain()
    by_hour = job.table.read().select(
        F.lit("hour"), F.concat_ws(" ", *HOUR_KEYS), "deviceId"
    )
    by_name = job.buckets.read().select(F.lit("name"), "name", "deviceId")
    combined_df = by_hour.union(by_name).toDF("layout", "bucket", "deviceId")
    return count_rows_and_devices(combined_df, ["layout", "bucket"])


def rollup_on_commit(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Update a rollup by day and name as hourly partitions are committed, and return it."""
    workspace = Workspace(spark, "rollup")
    topic = create_playback(workspace, data_dir, "device_topic")
    job = _create_lenient_ingest(
        workspace, topic.path, summary_path=workspace.claim("summary")
    )
    for _ in topic.in_stages(n_batches):
        job.catch_up()
    workspace.discard(topic.path)
    return job.rollup.summary.read().select(
        "logday", "name", "n_rows", "n_devices", "n_hours"
    )


def catch_up_in_rounds(
    spark: SparkSession, data_dir: str, n_batches: int = 8
) -> DataFrame:
    """Process the device topic backlog, rate-limited so its largest partition takes `n_batches`."""
    workspace = Workspace(spark, "backlog")
    job = _create_lenient_ingest(workspace, table_path(data_dir, "device_topic"))
    backlog = read_table(spark, data_dir, "device_topic")
    max_backlog = (
        backlog.groupBy("topic_partition").count().agg(F.max("count")).first()[0] or 1
    )
    return drain_backlog(job, backlog, limit=math.ceil(max_backlog / n_batches))


def generated_source_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an hourly table with as many generated events as the device topic has messages."""
    workspace = Workspace(spark, "generated")
    settings = GeneratedSettings(
        source=f"{workspace.name}_source",
        table=workspace.name,
        n_events=read_table(spark, data_dir, "device_topic").count(),
        **job_paths(workspace, "table"),
    )
    job = GeneratedIngest(spark, settings)
    job.catch_up()
    return job.table.read(job.table.marked())


def _create_lenient_ingest(
    workspace: Workspace, source: str, **options: Any
) -> DeviceHourlyIngest:
    settings = device_settings(workspace, source, on_bad_message="skip", **options)
    return DeviceHourlyIngest(workspace.spark, settings)

"""Ingest the ad topic into a minute-partitioned catalog table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import cached, create_local_df
from tidegate.functions.clock import parse_utc_datetime
from tidegate.functions.time_layout import HOURLY, MINUTELY
from tidegate.jobs.dead_letters import DeadLetters
from tidegate.jobs.declared_ingest import DeclaredIngest, DeclaredSettings
from tidegate.jobs.monitoring import track_reads
from tidegate.jobs.settings import TopicSettings
from tidegate.jobs.table_ingest import AdLogIngest
from tidegate.operators.decode import decode_timestamped, is_malformed
from tidegate.operators.offsets import get_resume_offsets
from tidegate.plans.common import (
    ad_settings,
    compare_row_counts,
    job_paths,
    create_playback,
    table_options,
)
from tidegate.sources.datasets import read_table, table_path
from tidegate.sources.formats import AD_EVENT, TOPIC_POSITION
from tidegate.sources.groups import StoredGroup
from tidegate.sources.positions import StartPosition
from tidegate.storage.scratch import Workspace, materialize
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.flow import MalformedMessageError


def ingest_ad_log_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad topic into minute partitions and return the rows visible in the catalog.

    The result holds every timestamped message in a partition closed by the watermark, including
    late and duplicate messages.
    """
    workspace = Workspace(spark, "ad_log")
    job = AdLogIngest(spark, ad_settings(workspace, table_path(data_dir, "ad_topic")))
    job.catch_up()
    return job.table.catalog.read()


def ingest_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ad ingest, deduplicating producer retries (identical messages that have a uuid)."""
    workspace = Workspace(spark, "no_repeats")
    job = AdLogIngest(
        spark, ad_settings(workspace, table_path(data_dir, "ad_topic"), event_id="uuid")
    )
    job.catch_up()
    return job.table.catalog.read()


def ingest_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ad topic with a custom schema and projection; return rows of committed hours."""
    settings = DeclaredSettings(
        source=table_path(data_dir, "ad_topic"),
        fields="uuid string, ad_type int, placement string, timestamp bigint",
        time_field="timestamp",
        select="""
            uuid, ad_type, coalesce(placement, 'unknown') AS placement,
            unix_millis(arrived_at) - timestamp AS lag_ms
        """,
        **table_options(Workspace(spark, "declared"), "placements"),
    )
    job = DeclaredIngest(spark, settings)
    job.catch_up()
    return job.table.catalog.read()


def restart_ad_log_minutely(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-10-28 00:00:00"
) -> DataFrame:
    """Stop and resume the ad ingest, counting visible rows per partition after each run."""
    workspace = Workspace(spark, "restart")
    topic = create_playback(workspace, data_dir, "ad_topic")
    settings = ad_settings(workspace, topic.path)

    topic.deliver_before(stop_at)
    first_run = AdLogIngest(spark, settings)
    first_run.catch_up()
    counts_after_stop = materialize(
        first_run.table.catalog.read().groupBy(*MINUTELY.keys).count()
    )

    topic.deliver_rest()
    second_run = AdLogIngest(spark, settings)
    second_run.catch_up()
    workspace.discard(topic.path)
    return compare_row_counts(
        MINUTELY.keys,
        rows_after_stop=counts_after_stop,
        rows_at_end=second_run.table.catalog.read(),
        rows_open=second_run.sink.open_rows(),
    ).drop("rows_open")


def ingest_added_column(
    spark: SparkSession, data_dir: str, added_at: str = "2024-10-28 00:00:00"
) -> DataFrame:
    """Add `placement` to the schema on restart and count rows by hour and placement.

    Rows ingested before the restart keep a null placement, even if their partition is rewritten.
    """
    workspace = Workspace(spark, "added_column")
    topic = create_playback(workspace, data_dir, "ad_topic")
    settings = ad_settings(workspace, topic.path)

    topic.deliver_before(added_at)
    AdLogIngest(spark, settings).catch_up()

    topic.deliver_rest()
    evolved_job = AdLogIngest(spark, replace(settings, added_fields="placement string"))
    evolved_job.catch_up()
    workspace.discard(topic.path)
    return compare_row_counts(
        [*HOURLY.keys, "placement"], n_rows=evolved_job.table.catalog.read()
    )


def resume_from_group_offsets(
    spark: SparkSession, data_dir: str, consumer_group: str = "ad_ingest"
) -> DataFrame:
    """Resume from consumer group offsets; report messages read and stored per topic partition."""
    offsets = materialize(_read_group_offsets(spark, data_dir, consumer_group))
    workspace = Workspace(spark, "resume")
    settings = ad_settings(
        workspace,
        table_path(data_dir, "ad_topic"),
        consumer_group=consumer_group,
        keep_position=True,
    )
    job = AdLogIngest(
        spark, settings, StartPosition.at_offsets(dict(offsets.collect()))
    )
    read_tracker = track_reads(job, workspace.claim("reads"))
    job.catch_up()
    return (
        offsets.join(read_tracker.read(), "topic_partition", "left")
        .join(_count_stored_by_topic_partition(job), "topic_partition", "left")
        .select(*offsets.columns, "first_offset", "n_read", "n_stored")
        .fillna(0, ["n_read", "n_stored"])
    )


def hand_over_consumer_group(
    spark: SparkSession,
    data_dir: str,
    consumer_group: str = "ad_ingest",
    hand_over_at: str = "2024-10-28 00:00:00",
) -> DataFrame:
    """Ingest the ad topic with two successive jobs that share only a consumer group and a table.

    For each topic partition, return the group's offsets before, between and after the jobs, the
    number of messages each job read, and the number stored.
    """
    workspace = Workspace(spark, "hand_over")
    messages = read_table(spark, data_dir, "ad_topic")
    topic = create_playback(workspace, data_dir, "ad_topic")
    store_path = workspace.claim("groups")
    group = StoredGroup(spark, store_path, consumer_group, "ad_topic")
    group.commit(dict(_read_group_offsets(spark, data_dir, consumer_group).collect()))
    settings = ad_settings(
        workspace,
        topic.path,
        consumer_group=consumer_group,
        group_store=store_path,
        keep_position=True,
    )

    def run_ingest(name: str) -> tuple[AdLogIngest, DataFrame]:
        job = AdLogIngest(
            spark, replace(settings, checkpoint=workspace.claim(f"{name}_checkpoint"))
        )
        read_tracker = track_reads(job, workspace.claim(f"{name}_reads"))
        job.catch_up()
        return job, read_tracker.read().selectExpr(
            "topic_partition", f"n_read AS n_read_{name}"
        )

    later_messages = messages.filter(
        F.col("arrived_at") >= parse_utc_datetime(hand_over_at)
    )
    topic.deliver_below(
        dict(later_messages.groupBy("topic_partition").min("topic_offset").collect())
    )
    start_offsets = group.positions()
    _, first_read_counts = run_ingest("first")
    handover_offsets = group.positions()

    topic.deliver_rest()
    second_job, second_read_counts = run_ingest("second")
    final_offsets = group.positions()
    workspace.discard(topic.path)

    offsets = create_local_df(
        spark,
        [
            (p, start_offsets[p], handover_offsets[p], final_offsets[p])
            for p in start_offsets
        ],
        "topic_partition bigint, start_offset bigint, handover_offset bigint, final_offset bigint",
    )
    return (
        offsets.join(first_read_counts, "topic_partition", "left")
        .join(second_read_counts, "topic_partition", "left")
        .join(_count_stored_by_topic_partition(second_job), "topic_partition", "left")
        .fillna(0, ["n_read_first", "n_read_second", "n_stored"])
    )


def recover_from_bad_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict ingest until a malformed message fails it, then resume in quarantine mode.

    Return the number of messages stored, quarantined and skipped per topic partition.
    """
    workspace = Workspace(spark, "bad_message")
    strict_settings = ad_settings(
        workspace,
        table_path(data_dir, "ad_topic"),
        on_bad_message="fail",
        keep_position=True,
    )
    reads_path = workspace.claim("reads")
    was_stopped = False
    for settings in (
        strict_settings,
        replace(strict_settings, on_bad_message="quarantine"),
    ):
        job = AdLogIngest(spark, settings)
        read_tracker = track_reads(job, reads_path)
        try:
            job.catch_up()
        except MalformedMessageError:
            was_stopped = True

    malformed = (
        job.quarantine.read()
        .withColumnRenamed("reason", "problem")
        .filter(is_malformed())
    )
    counts = compare_row_counts(
        ["topic_partition"], n_stored=job.sink.landed_rows(), n_quarantined=malformed
    )
    return (
        read_tracker.read()
        .join(counts, "topic_partition", "left")
        .withColumn("was_stopped", F.lit(was_stopped))
        .select(
            "topic_partition", "was_stopped", "n_stored", "n_quarantined", "n_skipped"
        )
        .fillna(0)
    )


def dead_letter_ad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected ad message with its topic position and rejection reason."""
    quarantine = _quarantine_rejects(Workspace(spark, "dead_letters"), data_dir)
    return quarantine.read().select(*TOPIC_POSITION.names, "payload", "reason")


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined ad messages that have quoted numbers or microsecond timestamps.

    The repair runs the regular ad ingest with the quarantine table as its source, so its
    checkpoint prevents duplicates and unrepairable messages are quarantined again.
    """
    workspace = Workspace(spark, "repair")
    quarantine = _quarantine_rejects(workspace, data_dir)
    settings = ad_settings(
        workspace, quarantine.path, on_bad_message="repair", keep_position=True
    )
    job = AdLogIngest(spark, settings)
    job.catch_up()
    job.drain()
    return job.table.read().select(
        *TOPIC_POSITION.names, *AD_EVENT.fields.names, *MINUTELY.keys
    )


def roll_files_by_size(
    spark: SparkSession, data_dir: str, target_bytes: int = 2**20
) -> DataFrame:
    """Write ad events to hourly partitions with a target file size and return file statistics."""
    path = Workspace(spark, "roll_by_size").claim("table")
    table = PartitionedTable(
        spark, path, AD_EVENT.fields, HOURLY.keys, target_bytes=target_bytes
    )
    events = decode_timestamped(read_table(spark, data_dir, "ad_topic"), AD_EVENT)
    events_with_partition_keys = events.withColumns(HOURLY.values("event_time"))
    with cached(events_with_partition_keys.select(table.schema.names)) as df:
        table.append(df)

    file_stats = (
        table.read_with_files().groupBy(*HOURLY.keys, "file_name", "file_size").count()
    )
    return file_stats.groupBy(*HOURLY.keys).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("total_bytes"),
        F.max("file_size").alias("largest_bytes"),
    )


def _read_group_offsets(
    spark: SparkSession, data_dir: str, consumer_group: str
) -> DataFrame:
    """Return the group's `resume_offset` for each ad topic partition, or null if it has none."""
    commits = read_table(spark, data_dir, "group_offsets").filter(
        (F.col("consumer_group") == consumer_group) & (F.col("topic") == "ad_topic")
    )
    partitions = (
        read_table(spark, data_dir, "ad_topic").select("topic_partition").distinct()
    )
    offsets = partitions.join(get_resume_offsets(commits), "topic_partition", "left")
    return offsets.select("topic_partition", "resume_offset")


def _count_stored_by_topic_partition(job: AdLogIngest) -> DataFrame:
    return compare_row_counts(["topic_partition"], n_stored=job.sink.landed_rows())


def _quarantine_rejects(workspace: Workspace, data_dir: str) -> PartitionedTable:
    settings = TopicSettings(
        source=table_path(data_dir, "ad_topic"), **job_paths(workspace, "rejected")
    )
    job = DeadLetters(workspace.spark, settings)
    job.catch_up()
    return job.quarantine

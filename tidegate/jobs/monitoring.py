"""Monitoring hooks that report the metrics and progress of a running ingestion job."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidegate.jobs.base import Job
from tidegate.jobs.table_ingest import TableIngest
from tidegate.operators.decode import is_malformed
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.metrics import MetricsRecorder
from tidegate.streaming.totals import TotalsSink


def record_metrics(job: Job, metrics_path: str, stall_seconds: float = 300) -> None:
    """Configure a job to write per-batch metrics to `metrics_path` under its class name."""
    recorder = MetricsRecorder(
        job.spark,
        metrics_path,
        type(job).__name__,
        backlog=job.backlog,
        partitions=job.sink if isinstance(job, TableIngest) else None,
        stall_seconds=stall_seconds,
    )
    job.flow.before_batch.append(recorder.begin)
    job.flow.observers.append(recorder)


def track_reads(job: Job, path: str) -> PartitionedTable:
    """Configure a job to maintain a table of consumed offsets and counts per topic partition.

    `n_skipped` counts the messages that were neither stored nor malformed.
    """
    aggregations = {
        "first_offset": F.min,
        "next_offset": F.max,
        "n_read": F.sum,
        "n_skipped": F.sum,
    }
    schema = ", ".join(f"{name} bigint" for name in ["topic_partition", *aggregations])
    table = PartitionedTable(job.spark, path, schema, ["consumer_group"])
    progress_columns = [
        F.lit(job.settings.consumer_group).alias("consumer_group"),
        F.col("topic_partition"),
        F.col("topic_offset").alias("first_offset"),
        (F.col("topic_offset") + 1).alias("next_offset"),
        F.lit(1).alias("n_read"),
        (F.isnotnull("problem") & ~is_malformed()).cast("int").alias("n_skipped"),
    ]
    sink = TotalsSink(table, job.flow.state_folder("reads"), aggregations)
    job.flow.route(sink, select=lambda df: df.select(progress_columns))
    return table

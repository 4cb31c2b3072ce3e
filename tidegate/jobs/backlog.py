"""Process a topic's backlog in rate-limited batches."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.jobs.table_ingest import TableIngest
from tidegate.operators.running import running_sum, with_running_aggregates
from tidegate.operators.spread import binned_range_join
from tidegate.storage.files import escape_glob
from tidegate.storage.partitions import list_partitions
from tidegate.storage.scratch import ScratchSpace, file_writer, materialize

_REPORT_SCHEMA = """
    round_no int, n_read bigint, n_stored bigint, watermark bigint,
    n_committed bigint, n_republished bigint
"""


def drain_backlog(job: TableIngest, backlog: DataFrame, limit: int) -> DataFrame:
    """Ingest `backlog` in batches of at most `limit` messages per topic partition.

    Returns the read, stored, committed and republished counts per batch, keyed by `round_no`.
    The first call splits the backlog into batches in one pass and persists them with the job's
    checkpoint, which must not be used for anything else. Later calls resume from the first
    unfinished batch.
    """
    if limit < 1:
        raise ValueError("the limit must be at least one message")
    state = ScratchSpace(job.spark, job.flow.state_folder("backlog"))
    pointer_path = f"{state.root}/batches.txt"
    reports_path = f"{state.root}/reports"
    if not state.exists(pointer_path):
        staging_path = state.new_path("batches")
        file_writer(_assign_batches(backlog, limit)).partitionBy("batch").parquet(
            staging_path
        )
        state.create_text(pointer_path, staging_path)
    batches_path = state.read_text(pointer_path)

    state.make_folder(reports_path)
    for partition in list_partitions(state, batches_path, ["batch"]):
        report_file = f"{reports_path}/{partition.replace('=', '-')}.json"
        if not state.exists(report_file):
            reader = job.spark.read.schema(backlog.schema)
            messages = reader.parquet(escape_glob(f"{batches_path}/{partition}"))
            state.create_text(
                report_file,
                _ingest_batch(job, messages, int(partition.removeprefix("batch="))),
            )
        state.discard_published(f"{batches_path}/{partition}")
    reports_df = job.spark.read.schema(_REPORT_SCHEMA).json(escape_glob(reports_path))
    return reports_df.withColumn("watermark", F.timestamp_seconds("watermark"))


def _assign_batches(backlog: DataFrame, limit: int) -> DataFrame:
    """Add a `batch` number to each message, zero-padded so that it sorts lexicographically."""
    offsets_df = backlog.select("topic_partition", "topic_offset")
    ranked_df = with_running_aggregates(
        offsets_df, ["topic_partition"], ["topic_offset"], rank=running_sum(F.lit(1))
    )
    batch_id = F.expr(f"lpad(rank div {limit} + 1, 12, '0') AS batch")
    ranges_df = ranked_df.groupBy("topic_partition", batch_id).agg(
        F.min("topic_offset").alias("first"), F.max("topic_offset").alias("last")
    )
    return binned_range_join(
        backlog, materialize(ranges_df), "topic_partition", "topic_offset"
    )


def _ingest_batch(job: TableIngest, messages: DataFrame, batch_id: int) -> str:
    """Commit one batch and return its report as a JSON line."""
    batch_report = job.flow.process(job.prepare(messages), batch_id)
    sink_state = job.sink.state()
    report = {
        "round_no": batch_id,
        "n_read": batch_report.n_messages,
        "n_stored": batch_report.n_messages - sum(batch_report.problems.values()),
        "watermark": sink_state.watermark,
        "n_committed": len(sink_state.first_committed),
        "n_republished": len(sink_state.republished),
    }
    return json.dumps(report)

"""Record metrics for every committed batch, for use in dashboards and alerts."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.storage.files import escape_glob
from tidegate.storage.scratch import ScratchSpace
from tidegate.streaming.flow import BatchReport
from tidegate.streaming.partition_commit import PartitionCommitSink

_METRICS_SCHEMA = """
    job string, batch_id bigint, n_messages bigint, n_rejected bigint, n_read_so_far bigint,
    backlog_messages bigint, duration_seconds double, messages_per_second double, watermark bigint,
    n_partitions_committed bigint, commit_latency_seconds double, seconds_behind double,
    is_stalled boolean
"""

# Hidden folder containing a marker file for each in-progress batch.
_RUNNING_BATCHES_DIR = "_running/batches"


class MetricsRecorder:
    """A pipeline observer that writes one JSON line per batch to `folder`.

    The backlog is the number of source messages still unread after the batch, and `seconds_behind`
    is the age of the latest message read. Commit latency is the longest wait since data became
    eligible for commit, measured on the broker's clock and including batch processing time. The
    wait starts at a partition's end, or at a record's arrival if `partitions` is not set.

    A job is stalled if a running or completed batch exceeds `stall_seconds`, or if the job has a
    backlog and its watermark is not advancing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: str,
        *,
        backlog: Callable[[], Mapping[int, int] | None],
        partitions: PartitionCommitSink | None = None,
        stall_seconds: float = 300,
    ):
        self._files = ScratchSpace(spark, f"{folder}/{_RUNNING_BATCHES_DIR}")
        self._files.make_folder(self._files.root)
        self._folder = folder
        self._job = job
        self._backlog = backlog
        self._partitions = partitions
        self._stall_seconds = stall_seconds

    def begin(self, batch_id: int) -> None:
        """Mark a batch as in progress. A retry after a crash keeps the original start time."""
        if not self._files.exists(f"{self._files.root}/{self._name(batch_id)}"):
            marker = {"job": self._job, "batch_id": batch_id, "started": time.time()}
            marker["stall_seconds"] = self._stall_seconds
            self._files.create_text(
                self._files.claim(self._name(batch_id)), json.dumps(marker)
            )

    def __call__(self, report: BatchReport) -> None:
        if not self._files.exists(self._path(report.batch_id)):
            self._record(report)
        self._files.discard(f"{self._files.root}/{self._name(report.batch_id)}")

    def _record(self, report: BatchReport) -> None:
        duration = time.time() - report.started
        previous_path = self._path(report.batch_id - 1)
        previous_record = (
            json.loads(self._files.read_text(previous_path))
            if self._files.exists(previous_path)
            else {}
        )
        n_read = previous_record.get("n_read_so_far", 0) + report.n_messages
        backlog = (
            None
            if (unread_counts := self._backlog()) is None
            else sum(unread_counts.values())
        )
        record = {
            "job": self._job,
            "batch_id": report.batch_id,
            "n_messages": report.n_messages,
            "n_rejected": sum(report.problems.values()),
            "n_read_so_far": n_read,
            "backlog_messages": backlog,
            "duration_seconds": duration,
            "messages_per_second": report.n_messages / duration,
            "is_stalled": duration > self._stall_seconds,
        }
        committable_at = report.first_arrival
        if self._partitions:
            state = self._partitions.state()
            committable_at = state.due_since
            record["watermark"] = state.watermark
            record["n_partitions_committed"] = len(state.first_committed) + len(
                state.republished
            )
            record["is_stalled"] |= bool(
                backlog
            ) and state.watermark == previous_record.get("watermark")
        if report.last_arrival is not None:
            record["seconds_behind"] = report.started + duration - report.last_arrival
            if committable_at is not None:
                wait_seconds = max(report.last_arrival - committable_at, 0)
                record["commit_latency_seconds"] = wait_seconds + duration
        self._files.create_text(self._path(report.batch_id), json.dumps(record) + "\n")

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{self._name(batch_id)}"

    def _name(self, batch_id: int) -> str:
        return f"{self._job}-{batch_id:09d}.json"


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per job and batch. Running batches report only duration and stall status."""
    completed_df = spark.read.schema(_METRICS_SCHEMA).json(escape_glob(folder))
    marker_reader = spark.read.schema(
        "job string, batch_id bigint, started double, stall_seconds double"
    )
    started_df = marker_reader.option("ignoreMissingFiles", True).json(
        escape_glob(f"{folder}/{_RUNNING_BATCHES_DIR}")
    )
    elapsed_seconds = time.time() - F.col("started")
    running_df = started_df.join(completed_df, ["job", "batch_id"], "left_anti").select(
        "job",
        "batch_id",
        elapsed_seconds.alias("duration_seconds"),
        (elapsed_seconds > F.col("stall_seconds")).alias("is_stalled"),
    )
    batches_df = completed_df.unionByName(running_df, allowMissingColumns=True)
    return batches_df.withColumn("watermark", F.timestamp_seconds("watermark"))

"""Run a stream in micro-batches, decoding each batch once for any number of sinks."""

from __future__ import annotations

import logging
import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidegate.execution import cached, run_together
from tidegate.operators.decode import MALFORMED_MESSAGE
from tidegate.storage.sized_writer import estimate_row_bytes
from tidegate.streaming.sink import Batch, Sink

log = logging.getLogger(__name__)

Selection = Callable[[DataFrame], DataFrame]

# Returns whether a sink accepts messages with a given `problem` value (None means no error).
ErrorFilter = Callable[[str | None], bool]


def has_no_problem(problem: str | None) -> bool:
    return problem is None


class MalformedMessageError(ValueError):
    """Raised when strict decoding finds a malformed message, before its batch is committed."""


@dataclass(frozen=True)
class BatchReport:
    """Statistics for one batch. Times are epoch seconds; `started` is when processing began."""

    batch_id: int
    started: float
    n_messages: int
    n_bytes: int
    problems: dict[str, int]
    first_arrival: int | None
    last_arrival: int | None


class _Route(NamedTuple):
    sink: Sink
    takes: ErrorFilter
    select: Selection

    def share_of(self, batch: Batch) -> Batch:
        df = batch.rows
        accepted_stats = [stats for stats in batch.tallies if self.takes(stats.problem)]
        if len(accepted_stats) < len(batch.tallies):
            error_codes = sorted({stats.problem or "" for stats in accepted_stats})
            df = df.filter(F.expr("coalesce(problem, '')").isin(error_codes))
        return Batch(batch.id, self.select(df), accepted_stats)


class StreamPipeline:
    """Writes each micro-batch to its sinks, then notifies observers.

    Spark checkpoints a batch only after all sinks and observers return, and replays it otherwise.
    Each sink has its own commit log, so it skips batches that it has already committed.
    """

    def __init__(
        self,
        open_stream: Callable[[], DataFrame],
        checkpoint: str,
        trigger_seconds: int,
    ):
        self.checkpoint = checkpoint
        self.trigger_seconds = trigger_seconds
        self.observers: list[Callable[[BatchReport], None]] = [_log_batch_errors]
        self.before_batch: list[Callable[[int], None]] = []
        self._open_stream = open_stream
        self._routes: list[_Route] = []
        self._failure: Exception | None = None

    def state_folder(self, sink_name: str) -> str:
        """Return a sink's commit log path under the checkpoint, which scopes the batch IDs."""
        return f"{self.checkpoint}/sinks/{sink_name}"

    def route(
        self,
        sink: Sink,
        *,
        takes: ErrorFilter = lambda problem: True,
        select: Selection = lambda df: df,
    ) -> None:
        """Register a sink to receive each batch filtered by `takes` and transformed by `select`."""
        self._routes.append(_Route(sink, takes, select))

    def start(self) -> StreamingQuery:
        """Run until stopped, with one batch and one checkpoint every `trigger_seconds`."""
        return (
            self._writer()
            .trigger(processingTime=f"{self.trigger_seconds} seconds")
            .start()
        )

    def catch_up(self) -> None:
        """Process all currently available data, then stop. Re-raise any batch failure."""
        self._failure = None
        try:
            self._writer().trigger(availableNow=True).start().awaitTermination()
        except StreamingQueryException:
            if self._failure is None:
                raise
        if self._failure is not None:
            raise self._failure

    def process(self, df: DataFrame, batch_id: int) -> BatchReport:
        """Commit one batch to all sinks."""
        start_time = time.time()
        for hook in self.before_batch:
            hook(batch_id)
        # Cache only decoded rows; raw rows are just as cheap to re-read.
        with cached(df) if "problem" in df.columns else nullcontext(df) as batch_df:
            batch = Batch(
                batch_id,
                batch_df,
                _collect_batch_stats(batch_df, [route.sink for route in self._routes]),
            )
            writes = [
                partial(route.sink.write, route.share_of(batch))
                for route in self._routes
            ]
            run_together(batch_df.sparkSession, *writes)
        report = _build_batch_report(batch, start_time)
        for observer in self.observers:
            observer(report)
        return report

    def _writer(self) -> DataStreamWriter:
        writer = self._open_stream().writeStream.foreachBatch(
            self._process_or_note_failure
        )
        return writer.option("checkpointLocation", self.checkpoint)

    def _process_or_note_failure(self, df: DataFrame, batch_id: int) -> None:
        try:
            # Batches use the query's cloned session, so this setting affects only this query.
            df.sparkSession.conf.set(
                "spark.sql.inMemoryColumnarStorage.compressed", "false"
            )
            self.process(df, batch_id)
        except Exception as exc:
            self._failure = exc
            raise


def _collect_batch_stats(df: DataFrame, sinks: Sequence[Sink]) -> list[Row]:
    """Return one row of statistics for each combination of error code and partition in a batch.

    This is the first pass over the batch, so it detects malformed messages before any write.
    """
    error_expr = "problem" if "problem" in df.columns else "string(NULL) AS problem"
    arrival_expr = (
        "unix_seconds(arrived_at)" if "arrived_at" in df.columns else "bigint(NULL)"
    )
    group_keys = dict.fromkeys(key for sink in sinks for key in sink.tally_keys)
    stats_df = df.groupBy(F.expr(error_expr), *group_keys).agg(
        F.expr("count(*) AS n_messages"),
        F.sum(estimate_row_bytes(df.schema)).alias("n_bytes"),
        F.expr(f"min({arrival_expr}) AS first_arrival"),
        F.expr(f"max({arrival_expr}) AS last_arrival"),
        *(aggregate for sink in sinks for aggregate in sink.tally_aggregates),
    )
    try:
        return stats_df.collect()
    except Exception as exc:
        if error_match := re.search(rf"{MALFORMED_MESSAGE} [^:]*: \w+", str(exc)):
            raise MalformedMessageError(error_match[0]) from None
        raise


def _build_batch_report(batch: Batch, start_time: float) -> BatchReport:
    error_counts: Counter[str] = Counter()
    for stats in batch.tallies:
        if stats.problem:
            error_counts[stats.problem] += stats.n_messages
    arrival_stats = [
        stats for stats in batch.tallies if stats.first_arrival is not None
    ]
    return BatchReport(
        batch_id=batch.id,
        started=start_time,
        n_messages=batch.n_messages,
        n_bytes=batch.n_bytes,
        problems=dict(error_counts),
        first_arrival=min(
            (stats.first_arrival for stats in arrival_stats), default=None
        ),
        last_arrival=max((stats.last_arrival for stats in arrival_stats), default=None),
    )


def _log_batch_errors(report: BatchReport) -> None:
    if report.problems:
        log.warning(
            "batch %d: of %d messages, some could not be stored as they are: %s",
            report.batch_id,
            report.n_messages,
            report.problems,
        )

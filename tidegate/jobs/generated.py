"""Populate a table with synthetic events to test a sink before connecting a topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.functions.clock import event_time
from tidegate.functions.time_layout import HOURLY
from tidegate.jobs.settings import Settings
from tidegate.jobs.upsert import latest_reports_table
from tidegate.sources.generated import GENERATED_EVENT, GeneratedEvents
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.flow import BatchReport, StreamPipeline
from tidegate.streaming.high_water import HighWaterMarkSink
from tidegate.streaming.partition_commit import PartitionCommitSink
from tidegate.streaming.source_table import register_source_table
from tidegate.streaming.upsert import UpsertSink


@dataclass(frozen=True, kw_only=True)
class GeneratedSettings(Settings):
    """Settings for `GeneratedIngest`. `source` is the stream's table name in SQL queries.

    keyed: upsert the latest event per device instead of storing all events in hourly partitions.
    """

    table: str
    n_events: int
    keyed: bool = False


class GeneratedIngest:
    """Ingests synthetic device events into a table. All data is published once the sequence ends."""

    def __init__(self, spark: SparkSession, settings: GeneratedSettings):
        self.spark = spark
        self.settings = settings
        self.flow = StreamPipeline(
            self._open, settings.checkpoint_folder(), settings.trigger_seconds
        )
        self._events = GeneratedEvents(settings.n_events)
        self._has_ended = False
        state_path = self.flow.state_folder("table")
        if settings.keyed:
            self.sink = UpsertSink(
                latest_reports_table(spark, settings.table, settings.path), state_path
            )
        else:
            table = PartitionedTable.declare(
                spark, settings.table, settings.path, GENERATED_EVENT, HOURLY.keys
            )
            self.sink = PartitionCommitSink(
                table, HOURLY, state_path, policies=[table.mark]
            )
        self.table = self.sink.table
        self.flow.route(self.sink)
        self._reached = HighWaterMarkSink(
            spark, self.flow.state_folder("sequence"), "seq"
        )
        self.flow.route(self._reached)
        self.flow.observers.append(self._finish_at_end)

    def start(self) -> StreamingQuery:
        """Generate one batch per trigger until stopped."""
        return self.flow.start()

    def catch_up(self) -> None:
        """Generate the remaining events as fast as the sink can write them, then stop."""
        while not self._has_ended:
            self.flow.catch_up()

    def _open(self) -> DataFrame:
        events_df = self._events.read(self.spark).withColumn(
            "event_time", event_time("ctime")
        )
        register_source_table(events_df, self.settings.source)
        return self.spark.table(self.settings.source).withColumns(
            HOURLY.values("event_time")
        )

    def _finish_at_end(self, report: BatchReport) -> None:
        if (
            max(self._reached.marks().values(), default=-1)
            >= self.settings.n_events - 1
        ):
            if isinstance(self.sink, PartitionCommitSink):
                self.sink.drain()
            self._has_ended = True

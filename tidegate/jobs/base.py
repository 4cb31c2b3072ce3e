"""Base class for jobs that read a topic or a sharded stream."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.jobs.settings import StreamSettings, TopicSettings
from tidegate.sources.positions import GROUP_OFFSETS, StartPosition
from tidegate.streaming.flow import BatchReport, StreamPipeline
from tidegate.streaming.high_water import HighWaterMarkSink


class Job(ABC):
    """Connects a source to sinks. A new job with the same settings resumes where the last stopped.

    `start` overrides the start position in the settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: TopicSettings | StreamSettings,
        start: StartPosition | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.source = settings.open_source()
        self.flow = StreamPipeline(
            self._open, settings.checkpoint_folder(), settings.trigger_seconds
        )
        self._start = start or settings.start()
        self.group = (
            settings.open_group(spark) if isinstance(settings, TopicSettings) else None
        )
        if self.group:
            has_explicit_start = start or self._start.kind == GROUP_OFFSETS
            if not has_explicit_start and (committed_offsets := self.group.positions()):
                self._start = StartPosition.at_offsets(committed_offsets)
            state_path = self.flow.state_folder("offsets")
            self._offsets = HighWaterMarkSink(
                spark, state_path, "topic_offset", by="topic_partition"
            )
            self.flow.route(self._offsets)
            self.flow.observers.append(self._hand_over)

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Transform raw messages, streaming or batch, into the rows routed to the sinks."""

    def start(self) -> StreamingQuery:
        """Start the streaming query, which runs until stopped."""
        return self.flow.start()

    def catch_up(self) -> None:
        """Process all data currently available in the source, then stop."""
        self.flow.catch_up()

    def backlog(self) -> dict[int, int] | None:
        """Return the consumer lag after the latest batch; see `Source.backlog`."""
        return self.source.backlog(self.spark, self.flow.checkpoint)

    def _hand_over(self, report: BatchReport) -> None:
        """Commit group offsets after each batch so a new job can resume without the checkpoint."""
        self.group.commit(
            {
                partition: last_offset + 1
                for partition, last_offset in self._offsets.marks().items()
            }
        )

    def _open(self) -> DataFrame:
        return self.prepare(self._read_source())

    def _read_source(self) -> DataFrame:
        return self.source.open(self.spark, self.flow.checkpoint, self._start)

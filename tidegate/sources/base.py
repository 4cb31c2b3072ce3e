"""Base interface for raw message sources."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tidegate.sources.positions import StartPosition


class Source(ABC):
    """A replayable streaming source with a string or binary `payload` column."""

    def open(
        self, spark: SparkSession, checkpoint: str, start: StartPosition
    ) -> DataFrame:
        """Open the stream for a job. On restart, the checkpointed position overrides `start`."""
        saved_start = StartPosition.remembered(spark, checkpoint)
        stream_df = self.read(spark, saved_start or start)
        if saved_start is None:
            self._prepare_first_start(stream_df, checkpoint, start)
            start.remember(spark, checkpoint)
        return stream_df

    @abstractmethod
    def read(self, spark: SparkSession, start: StartPosition) -> DataFrame:
        """Return a streaming DataFrame that starts at the given position."""

    def backlog(self, spark: SparkSession, checkpoint: str) -> dict[int, int] | None:
        """Count the messages after the checkpoint's latest batch, or return None if unknown.

        Counts are keyed by topic partition. Sources without topic partitions use the key 0.
        """
        return None

    def _prepare_first_start(
        self, stream_df: DataFrame, checkpoint: str, start: StartPosition
    ) -> None:
        """Initialize a new checkpoint for start positions that `read` cannot express."""
        return None

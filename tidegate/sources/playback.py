"""Replay recorded messages into a live file log to simulate stops, restarts and late data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions.clock import parse_utc_datetime
from tidegate.storage.files import FileSystem
from tidegate.storage.scratch import file_writer

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Playback:
    """Replays recorded messages unchanged into the file log at `path`, based on `arrived_at`."""

    def __init__(self, recorded_df: DataFrame, path: str):
        self.path = path
        self._undelivered = recorded_df
        FileSystem(recorded_df.sparkSession, path).make_folder(path)

    def deliver_before(self, cutoff: str | datetime) -> None:
        """Deliver the messages that arrived before `cutoff`."""
        self._deliver(F.col("arrived_at") < parse_utc_datetime(cutoff))

    def deliver_below(self, offsets: Mapping[int, int]) -> None:
        """Deliver each topic partition up to its offset (exclusive), or in full if it has none."""
        offset_map = F.map_from_arrays(
            F.lit(list(offsets)), F.lit(list(offsets.values()))
        )
        end_offset = F.try_element_at(
            offset_map.cast("map<bigint, bigint>"), "topic_partition"
        )
        self._deliver(F.coalesce(F.col("topic_offset") < end_offset, F.lit(True)))

    def deliver_rest(self) -> None:
        """Deliver all remaining messages."""
        self._deliver(F.lit(True))

    def in_stages(self, n_stages: int) -> Iterator[int]:
        """Deliver all messages in equal time intervals, yielding the 1-based stage after each."""
        arrival_us = F.unix_micros("arrived_at")
        min_us, max_us = self._undelivered.agg(
            F.min(arrival_us), F.max(arrival_us)
        ).first()
        for stage in range(1, n_stages):
            if min_us is not None:
                cutoff_us = min_us + (max_us - min_us) * stage // n_stages
                self.deliver_before(_EPOCH + timedelta(microseconds=cutoff_us + 1))
            yield stage
        self.deliver_rest()
        yield n_stages

    def _deliver(self, condition: Column) -> None:
        file_writer(self._undelivered.filter(condition)).parquet(self.path, "append")
        self._undelivered = self._undelivered.filter(~condition)

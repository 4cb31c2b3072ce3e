"""Track the event-time watermark across batches.

The watermark is stored in the sink's own ledger because Spark's watermark lags by one batch and
would leave the last partitions of a run uncommitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import Row

from tidegate.functions.clock import WATERMARK_DELAY_SECONDS


class WatermarkState(TypedDict):
    """The watermark and each input's maximum event time and last arrival time, in epoch seconds."""

    watermark: int | None
    inputs: dict[str, tuple[int, int]]


INITIAL_WATERMARK_STATE = WatermarkState(watermark=None, inputs={})


@dataclass(frozen=True)
class WatermarkStrategy:
    """Computes a non-decreasing watermark as the maximum event time minus `delay_seconds`.

    With `follows_slowest`, watermarks are tracked per topic partition and the minimum is used, so
    hourly partitions are not committed before a lagging topic partition catches up. A topic
    partition is excluded as idle once its last arrival is at least `idle_seconds` behind the latest
    arrival on any other. `backlog` lists topic partitions with messages beyond the current batch.
    These are never idle, and each blocks the watermark until its first event has been read.
    """

    delay_seconds: int = WATERMARK_DELAY_SECONDS
    follows_slowest: bool = False
    idle_seconds: int | None = None
    backlog: Callable[[], Iterable[int] | None] = tuple

    @property
    def tally_keys(self) -> list[str]:
        return ["topic_partition"] if self.follows_slowest else []

    def advance(
        self, previous_state: WatermarkState, batch_stats: Iterable[Row]
    ) -> WatermarkState:
        """Return the updated state, using the maximum event times (`newest`) in `batch_stats`."""
        inputs = dict(previous_state["inputs"])
        for row in batch_stats:
            input_id = str(row.topic_partition) if self.follows_slowest else "all"
            timestamps = (row.newest, row.last_arrival or 0)
            inputs[input_id] = tuple(
                map(max, timestamps, inputs.get(input_id, timestamps))
            )
        backlogged_inputs = (
            set(map(str, self.backlog() or ())) if self.follows_slowest else set()
        )
        if not inputs or not backlogged_inputs.issubset(inputs):
            return WatermarkState(watermark=previous_state["watermark"], inputs=inputs)

        latest_arrival = max(arrival for _, arrival in inputs.values())
        min_event_time = min(
            event_time
            for input_id, (event_time, arrival) in inputs.items()
            if input_id in backlogged_inputs
            or not self.idle_seconds
            or latest_arrival - arrival < self.idle_seconds
        )
        candidates = (min_event_time - self.delay_seconds, previous_state["watermark"])
        return WatermarkState(
            watermark=max(ts for ts in candidates if ts is not None), inputs=inputs
        )

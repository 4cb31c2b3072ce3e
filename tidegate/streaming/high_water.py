"""Track a pipeline's progress through its source using high-water marks."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidegate.storage.ledger import Plan
from tidegate.streaming.sink import Batch, Sink


class HighWaterMarkSink(Sink):
    """Tracks the maximum value of `column`, optionally grouped by the integer column `by`.

    Uses only batch statistics. Pipeline observers see new marks only after all sinks finish.
    """

    def __init__(
        self, spark: SparkSession, state_path: str, column: str, by: str | None = None
    ):
        super().__init__(spark, state_path)
        self._by = by
        self.tally_keys = [by] if by else []
        self.tally_aggregates = [F.max(column).alias("high_water")]

    def marks(self) -> dict[int | None, int]:
        return dict((self._ledger.last_plan() or {}).get("marks", ()))

    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        marks = dict(previous_plan["marks"]) if previous_plan else {}
        for stats in batch.tallies:
            group_key = self._by and stats[self._by]
            marks[group_key] = max(
                stats.high_water, marks.get(group_key, stats.high_water)
            )
        return {"marks": list(marks.items())}

    def _publish(self, plan: Plan) -> None:
        """No-op: all state is stored in the commit log."""

    def _tidy(self, plan: Plan) -> None:
        """No-op: this sink stages no files."""

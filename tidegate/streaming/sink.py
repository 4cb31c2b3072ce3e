"""Base classes for sinks that commit each batch exactly once, even if it is replayed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession

from tidegate.storage.ledger import CommitLog, Plan
from tidegate.storage.table import PartitionedTable


class Batch(NamedTuple):
    """A micro-batch's rows and the statistics (`tallies`) collected in the first pass over it."""

    id: int
    rows: DataFrame
    tallies: Sequence[Row]

    @property
    def n_messages(self) -> int:
        return sum(stats.n_messages for stats in self.tallies)

    @property
    def n_bytes(self) -> int:
        """An upper bound on the size of the rows before encoding."""
        return sum(stats.n_bytes for stats in self.tallies)


class Sink(ABC):
    """Commits batches through a commit log at `state_path`, which must stay with the checkpoint.

    To avoid an extra pass over each batch, a sink can add grouping keys (`tally_keys`) and
    aggregates (`tally_aggregates`) to the shared batch statistics.
    """

    tally_keys: Sequence[str] = ()
    tally_aggregates: Sequence[Column] = ()

    def __init__(self, spark: SparkSession, state_path: str):
        self.spark = spark
        self._ledger = CommitLog(spark, state_path, self._publish)

    def write(self, batch: Batch) -> None:
        """Commit a batch. If it is already in the log, only complete any interrupted commit."""
        previous_plan = self._ledger.recover()
        if previous_plan is None or batch.id > previous_plan["batch_id"]:
            self._commit(batch.id, self._prepare(batch, previous_plan))

    def _commit(self, batch_id: int, plan: Plan) -> None:
        self._ledger.commit(plan | {"batch_id": batch_id})
        self._tidy(plan)

    @abstractmethod
    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        """Stage the batch, hidden from readers, and return a plan that includes the new state."""

    @abstractmethod
    def _publish(self, plan: Plan) -> None:
        """Apply a commit plan. Implementations must be idempotent."""

    @abstractmethod
    def _tidy(self, plan: Plan) -> None:
        """Clean up a plan's staging files after the commit completes."""


class TableSink(Sink, ABC):
    """A sink whose plans list staged `changes` to a main table and any side tables."""

    def __init__(
        self, table: PartitionedTable, state_path: str, *side_tables: PartitionedTable
    ):
        super().__init__(table.spark, state_path)
        self.table = table
        self._tables = {target.path: target for target in (table, *side_tables)}

    def _publish(self, plan: Plan) -> None:
        for change in plan["changes"]:
            self._tables[change["table"]].publish(change)

    def _tidy(self, plan: Plan) -> None:
        for change in plan["changes"]:
            self._tables[change["table"]].scratch.discard(change["folder"])


class AppendSink(TableSink):
    """Appends each batch to a table as new files, so the table can be a streaming source."""

    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        if not batch.n_messages:
            return {"changes": []}
        return {"changes": [self.table.stage(batch.rows, raw_bytes=batch.n_bytes)]}

"""Merge each batch of a stream into a keyed table."""

from __future__ import annotations

from tidegate.operators.merge import KeyedTable
from tidegate.storage.ledger import Plan
from tidegate.streaming.sink import Batch, TableSink


class UpsertSink(TableSink):
    """Upserts each batch, keeping the highest-ranked row per key.

    If a key's event time moves it to another partition, it is removed from the old one.
    """

    def __init__(self, keyed: KeyedTable, state_path: str):
        super().__init__(keyed.table, state_path)
        self._keyed = keyed

    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        change = self._keyed.stage_merge(batch.rows)
        return {"changes": [change] if change else []}

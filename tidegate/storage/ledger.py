"""Two-phase commit for file writers.

A writer first stages its rows in a location hidden from readers and builds a plan to publish them.
Recording the plan is the commit point: publishing is idempotent, and recovery replays any recorded
plan that is not marked as done.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from tidegate.storage.scratch import ScratchSpace

Plan = dict[str, Any]


class CommitLog:
    """A single writer's versioned commit plans, stored as small JSON files in a directory."""

    def __init__(
        self, spark: SparkSession, folder: str, publish: Callable[[Plan], None]
    ):
        self._files = ScratchSpace(spark, folder)
        self._publish = publish

    def last_plan(self) -> Plan | None:
        """Return the latest recorded plan, whether or not it has been published."""
        version = self._last_number()
        return self._read(version) if version else None

    def recover(self) -> Plan | None:
        """Finish the last commit if it was interrupted, and return its plan."""
        version = self._last_number()
        if not version:
            return None
        plan = self._read(version)
        if not self._files.exists(self._path(version, "done")):
            self._carry_out(version, plan)
        return plan

    def commit(self, plan: Plan) -> None:
        """Record and publish a plan. Call `recover` before building the plan."""
        version = self._last_number() + 1
        self._files.create_text(
            self._files.claim(_name(version, "json")), json.dumps(plan)
        )
        self._carry_out(version, plan)

    def _carry_out(self, version: int, plan: Plan) -> None:
        self._publish(plan)
        self._files.touch(self._files.claim(_name(version, "done")))
        self._files.discard(self._path(version - 1, "json"))
        self._files.discard(self._path(version - 1, "done"))

    def _last_number(self) -> int:
        plan_files = [
            name
            for name in self._files.names(self._files.root)
            if name.endswith(".json")
        ]
        return max((int(name.removesuffix(".json")) for name in plan_files), default=0)

    def _read(self, version: int) -> Plan:
        return json.loads(self._files.read_text(self._path(version, "json")))

    def _path(self, version: int, extension: str) -> str:
        return f"{self._files.root}/{_name(version, extension)}"


class StateFile:
    """A small JSON object stored in a directory and replaced atomically by a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = CommitLog(spark, folder, publish=lambda plan: None)

    def read(self) -> dict[str, Any]:
        return self._ledger.last_plan() or {}

    def write(self, content: dict) -> None:
        self._ledger.commit(content)


def _name(version: int, extension: str) -> str:
    return f"{version:012d}.{extension}"

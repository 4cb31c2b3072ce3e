"""Start positions for streaming sources. They apply only to a job's first run."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tidegate.functions.clock import parse_utc_datetime
from tidegate.storage.files import FileSystem

# Start position types: the end of the stream, the oldest retained record, and a given timestamp.
LATEST = "LATEST"
TRIM_HORIZON = "TRIM_HORIZON"
AT_TIMESTAMP = "AT_TIMESTAMP"
GROUP_OFFSETS = "GROUP_OFFSETS"

_EPOCH_SECONDS_PATTERN = re.compile(r"\d{9,11}(\.\d+)?")
_START_FILE = "start-position.json"


@dataclass(frozen=True)
class StartPosition:
    """A start position type, with the `time` or per-partition `offsets` that it requires."""

    kind: str = TRIM_HORIZON
    time: datetime | None = None
    offsets: Mapping[int, int | None] = field(default_factory=dict)

    @classmethod
    def parse(cls, name: str, time: str | datetime | None = None) -> StartPosition:
        """Parse a start position from its case-insensitive name.

        Only AT_TIMESTAMP uses `time`, given as an ISO timestamp or epoch seconds.
        """
        kind = name.upper()
        if kind not in (LATEST, TRIM_HORIZON, AT_TIMESTAMP):
            raise ValueError(
                f"unknown start position {name!r}; use {LATEST}, {TRIM_HORIZON} or {AT_TIMESTAMP}"
            )
        if kind != AT_TIMESTAMP:
            return cls(kind)
        if not time:
            raise ValueError(f"the start position {AT_TIMESTAMP} needs a start_time")
        if isinstance(time, str) and _EPOCH_SECONDS_PATTERN.fullmatch(time):
            return cls(kind, datetime.fromtimestamp(float(time), UTC))
        return cls(kind, parse_utc_datetime(time))

    @classmethod
    def at_offsets(cls, offsets: Mapping[int, int | None]) -> StartPosition:
        """Start each topic partition at its given offset, defaulting to the earliest."""
        return cls(GROUP_OFFSETS, offsets=dict(offsets))

    @classmethod
    def remembered(cls, spark: SparkSession, checkpoint: str) -> StartPosition | None:
        """Load the start position saved in a checkpoint, or return None on the first run."""
        fs = FileSystem(spark, checkpoint)
        path = f"{checkpoint}/{_START_FILE}"
        if not fs.exists(path):
            return None
        state = json.loads(fs.read_text(path))
        return cls(
            state["kind"],
            state["time"] and parse_utc_datetime(state["time"]),
            dict(state["offsets"]),
        )

    def remember(self, spark: SparkSession, checkpoint: str) -> None:
        """Save this position in the checkpoint so that restarts ignore any other start position."""
        state = {
            "kind": self.kind,
            "time": self.time and self.time.isoformat(),
            "offsets": sorted(self.offsets.items()),
        }
        FileSystem(spark, checkpoint).create_text(
            f"{checkpoint}/{_START_FILE}", json.dumps(state)
        )

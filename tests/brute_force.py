"""Pure Python reference implementations of the library's Spark transformations."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import groupby

from tidegate.operators.segments import RollRule
from tidegate.sources.formats import INT, TEXT, MessageFormat


def decoded(payload: str | None, message_format: MessageFormat) -> tuple:
    """Parse a JSON payload into its field values, followed by an error code (None if valid)."""
    null_fields = (None,) * len(message_format.fields)
    text = (payload or "").lstrip(" \t\r\n")
    if not text:
        return (*null_fields, "empty")
    try:
        parsed, _ = json.JSONDecoder(parse_constant=int).raw_decode(text)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return (*null_fields, "not_object")

    values = []
    for field in message_format.fields:
        value = parsed.get(field.name)
        limit = 2**31 if field.dataType == INT else 2**63
        if value is None or (field.dataType == TEXT and isinstance(value, str)):
            values.append(value)
        elif field.dataType == TEXT:
            values.append(json.dumps(value, separators=(",", ":"), ensure_ascii=False))
        elif type(value) is int and -limit <= value < limit:
            values.append(value)
        else:
            return (*null_fields, "wrong_type")

    epoch_ms = parsed.get(message_format.time_field)
    if epoch_ms is None:
        return (*values, "no_time")
    return (
        *values,
        None if -62135596801000 < epoch_ms < 253402300800000 else "time_range",
    )


def split_into_segments(
    rows: Iterable[tuple], rule: RollRule
) -> list[tuple[int, list[tuple]]]:
    """Split (group, position, size, microseconds) rows into segments, numbered from 1 per group."""
    numbered_segments = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        segments: list[list[tuple]] = []
        for row in group:
            if not segments or _starts_new_segment(segments[-1], row, rule):
                segments.append([])
            segments[-1].append(row)
        numbered_segments += enumerate(segments, start=1)
    return numbered_segments


def _starts_new_segment(segment: list[tuple], row: tuple, rule: RollRule) -> bool:
    n_bytes = sum(record[2] for record in segment) + (
        0 if rule.may_overflow else row[2]
    )
    timeouts = [
        (segment[0], rule.max_age_seconds),
        (segment[-1], rule.max_idle_seconds),
    ]
    return n_bytes > rule.max_bytes or any(
        limit is not None and row[3] - start[3] >= limit * 1_000_000
        for start, limit in timeouts
    )

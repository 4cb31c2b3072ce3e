"""Fake topics and sharded streams that tests populate with synthetic messages."""

from __future__ import annotations

import json
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegate.functions.clock import parse_utc_datetime
from tidegate.sources.formats import STREAM_RECORD, TOPIC_MESSAGE

DAY = "2024-10-27"


def utc_time(time_str: str):
    """Parse a full ISO timestamp, or a UTC time of day on `DAY`, into a datetime."""
    return parse_utc_datetime(time_str if "-" in time_str else f"{DAY} {time_str}")


def epoch_millis(time_str: str) -> int:
    return (
        int(utc_time(time_str).timestamp()) * 1000
        + utc_time(time_str).microsecond // 1000
    )


def hour_partition(hour: str) -> str:
    return f"logday={DAY}/h={hour}"


def device_payload(
    event_time: str,
    device_id: str | None = "d1",
    name: str | None = "ping",
    **extra_fields,
) -> str:
    return json.dumps(
        {
            "deviceId": device_id,
            "name": name,
            "ctime": epoch_millis(event_time),
            **extra_fields,
        }
    )


def ad_payload(
    event_time: str, uuid: str | None = "u1", ad_type: int | None = 7, **extra_fields
) -> str:
    return json.dumps(
        {
            "uuid": uuid,
            "ad_type": ad_type,
            "timestamp": epoch_millis(event_time),
            **extra_fields,
        }
    )


def record(name: str | None, device_id: str | None = "d1") -> bytes:
    return json.dumps(
        {"deviceId": device_id, "name": name}, ensure_ascii=False
    ).encode()


def write_parquet_atomically(
    path: Path, schema: StructType, rows: Iterable[Sequence]
) -> None:
    """Write a Parquet file atomically so a running stream never reads a partial file."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), temp_path)
    temp_path.rename(path)


class _FakeLog:
    def __init__(self, folder: Path):
        folder.mkdir()
        self.path = str(folder)
        self._n_sent: Counter = Counter()

    def _append(
        self, schema: StructType, partition, arrival: str, key: str | None, payloads
    ) -> None:
        indexed_payloads = enumerate(payloads, start=self._n_sent[partition])
        rows = [
            (partition, offset, utc_time(arrival), key, payload)
            for offset, payload in indexed_payloads
        ]
        self._n_sent[partition] += len(rows)
        write_parquet_atomically(
            Path(self.path) / f"{self._n_sent.total():09d}.parquet", schema, rows
        )
        # Spark processes files in modification time order, so sleep to avoid ties.
        time.sleep(0.01)


class FakeTopic(_FakeLog):
    def send(
        self, *payloads: str | None, partition=0, arrival="12:00", key="k"
    ) -> None:
        self._append(TOPIC_MESSAGE, partition, arrival, key, payloads)


class FakeStream(_FakeLog):
    def send(self, *payloads: bytes, shard="shard-0", arrival="12:00", key="k") -> None:
        self._append(STREAM_RECORD, shard, arrival, key, payloads)

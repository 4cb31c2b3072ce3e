"""Synthetic device events for load testing a sink before a topic is connected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import cores
from tidegate.functions.clock import DAY, parse_utc_datetime
from tidegate.sources.formats import BIGINT, TEXT, struct_of

GENERATED_EVENT = struct_of(seq=BIGINT, deviceId=TEXT, name=TEXT, ctime=BIGINT)

_EVENT_NAMES = ("heartbeat", "power_reading", "temp_reading", "door_alarm")
_EVENTS_PER_DEVICE = 32
_BATCH_EVENTS_PER_CORE = 2_000_000
_MIN_BATCHES = 2


@dataclass(frozen=True)
class GeneratedEvents:
    """Synthetic events numbered from 0 and evenly spaced over a time range.

    All values are derived from the sequence number, so replaying a batch produces the same rows.
    """

    n_events: int
    first_event: str = "2024-01-01 00:00:00"
    span_seconds: int = DAY

    def batch_size(self, spark: SparkSession) -> int:
        """Return the number of events per batch, which may vary between runs."""
        max_batch_size = cores(spark) * _BATCH_EVENTS_PER_CORE
        return min(self.n_events // _MIN_BATCHES + 1, max_batch_size)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a stream with one batch per trigger. Batches after the last event are empty."""
        rate_df = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=self.batch_size(spark), numPartitions=cores(spark)
        )
        seq = F.col("value")
        n_devices = self.n_events // _EVENTS_PER_DEVICE + 1
        step_ms = self.span_seconds * 1000 / max(self.n_events, 1)
        return rate_df.filter(seq < self.n_events).select(
            seq.alias("seq"),
            F.concat(F.lit("gen-"), F.pmod(F.xxhash64(seq), F.lit(n_devices))).alias(
                "deviceId"
            ),
            F.get(
                F.lit(list(_EVENT_NAMES)), F.pmod(F.hash(seq), F.lit(len(_EVENT_NAMES)))
            ).alias("name"),
            (
                F.floor(seq * step_ms)
                + int(parse_utc_datetime(self.first_event).timestamp()) * 1000
            ).alias("ctime"),
        )

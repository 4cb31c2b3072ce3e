"""Message broker sources. Each requires its connector on the Spark application's classpath."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import cores
from tidegate.functions.json_members import decode_utf8
from tidegate.sources.base import Source
from tidegate.sources.formats import STREAM_RECORD
from tidegate.sources.groups import KafkaGroup
from tidegate.sources.positions import (
    AT_TIMESTAMP,
    GROUP_OFFSETS,
    LATEST,
    StartPosition,
)
from tidegate.storage.files import FileSystem

_KAFKA_EARLIEST = -2
_BATCH_MESSAGES_PER_CORE = 2_000_000

# Default mapping from envelope fields to the column names most hosted stream connectors use.
_RECORD_COLUMNS = {
    "shard_id": "shardId",
    "sequence_no": "sequenceNumber",
    "arrived_at": "approximateArrivalTimestamp",
    "partition_key": "partitionKey",
    "payload": "data",
}


@dataclass(frozen=True)
class KafkaTopic(Source):
    """A Kafka topic, read through Spark's Kafka connector.

    Offsets are tracked in the job's checkpoint. Each query uses a unique group ID prefixed with the
    consumer group name, so queries don't interfere with each other or the group's offsets.
    """

    brokers: str
    topic: str
    consumer_group: str | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self, start: StartPosition, n_cores: int) -> dict[str, str]:
        """Build the reader options. Skewed topic partitions are split to use all cores."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "minPartitions": str(n_cores),
            "maxOffsetsPerTrigger": str(n_cores * _BATCH_MESSAGES_PER_CORE),
        }
        if self.consumer_group:
            options["groupIdPrefix"] = self.consumer_group
        if start.kind == AT_TIMESTAMP:
            options["startingTimestamp"] = f"{start.time.timestamp() * 1000:.0f}"
            options["startingOffsetsByTimestampStrategy"] = "latest"
        elif start.kind == GROUP_OFFSETS:
            offsets = {
                partition: _KAFKA_EARLIEST if offset is None else offset
                for partition, offset in start.offsets.items()
            }
            options["startingOffsets"] = json.dumps({self.topic: offsets})
        else:
            options["startingOffsets"] = (
                "latest" if start.kind == LATEST else "earliest"
            )
        return options | dict(self.extra_options)

    def read(self, spark: SparkSession, start: StartPosition) -> DataFrame:
        options = self.options(self.in_all_partitions(spark, start), cores(spark))
        return self.as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def in_all_partitions(
        self, spark: SparkSession, start: StartPosition
    ) -> StartPosition:
        """Default missing offsets to earliest, as the connector requires one per partition."""
        if start.kind != GROUP_OFFSETS:
            return start
        return StartPosition.at_offsets(
            dict.fromkeys(self.group(spark).end_offsets()) | start.offsets
        )

    def group(self, spark: SparkSession) -> KafkaGroup:
        options = self.options(StartPosition(), n_cores=1)
        client_config = {
            name[len("kafka.") :]: options[name]
            for name in options
            if name.startswith("kafka.")
        }
        group_config = {"group.id": self.consumer_group} if self.consumer_group else {}
        return KafkaGroup(spark, client_config | group_config, self.topic)

    def backlog(self, spark: SparkSession, checkpoint: str) -> dict[int, int] | None:
        fs = FileSystem(spark, checkpoint)
        batch_ids = [
            int(name) for name in fs.names(f"{checkpoint}/offsets") if name.isdigit()
        ]
        if not batch_ids:
            return None
        offsets_json = fs.read_text(
            f"{checkpoint}/offsets/{max(batch_ids)}"
        ).splitlines()[-1]
        offsets = json.loads(offsets_json)[self.topic]
        end_offsets = self.group(spark).end_offsets()
        lag = {
            partition: end - offsets.get(str(partition), 0)
            for partition, end in end_offsets.items()
        }
        return {partition: count for partition, count in lag.items() if count > 0}

    @staticmethod
    def as_messages(raw_df: DataFrame) -> DataFrame:
        """Map the connector's rows to the common topic envelope schema."""
        return raw_df.select(
            F.col("partition").cast("bigint").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("arrived_at"),
            decode_utf8(F.col("key")).alias("msg_key"),
            decode_utf8(F.col("value")).alias("payload"),
        )


@dataclass(frozen=True)
class HostedStream(Source):
    """A cloud-hosted sharded stream, read through the Spark connector named `connector`.

    Option names vary by connector; use `extra_options` to add or override options.
    Similarly, use `record_columns` to map any envelope field to a SQL expression.
    """

    connector: str
    stream: str
    region: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    record_columns: Mapping[str, str] = field(default_factory=dict)
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self, start: StartPosition) -> dict[str, str]:
        """Build the reader options. The connector resolves credentials unless both keys are set."""
        if start.kind == GROUP_OFFSETS:
            raise ValueError("a sharded stream has no consumer group offsets")
        options = {
            "streamName": self.stream,
            "region": self.region,
            "startingPosition": start.kind,
        }
        if start.kind == AT_TIMESTAMP:
            options["startingTimestamp"] = start.time.isoformat()
        if self.access_key and self.secret_key:
            options |= {"accessKey": self.access_key, "secretKey": self.secret_key}
        return options | dict(self.extra_options)

    def read(self, spark: SparkSession, start: StartPosition) -> DataFrame:
        raw_df = (
            spark.readStream.format(self.connector)
            .options(**self.options(start))
            .load()
        )
        return self.as_records(raw_df)

    def as_records(self, raw_df: DataFrame) -> DataFrame:
        """Map the connector's rows to the common sharded stream envelope schema.

        Missing fields and sequence numbers that overflow 64 bits become null.
        """
        defaults = {
            target: source
            for target, source in _RECORD_COLUMNS.items()
            if source in raw_df.columns
        }
        exprs = (
            {"payload": _RECORD_COLUMNS["payload"]}
            | defaults
            | dict(self.record_columns)
        )
        return raw_df.select(
            [
                F.expr(exprs.get(column.name, "NULL"))
                .try_cast(column.dataType)
                .alias(column.name)
                for column in STREAM_RECORD
            ]
        )

"""Consumer group offsets, stored independently of job checkpoints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any, Protocol

from pyspark.sql import SparkSession

from tidegate.storage.ledger import StateFile
from tidegate.storage.partitions import partition_name

_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"


class ConsumerGroup(Protocol):
    """A group's committed offsets for one topic: the next offset to read in each partition."""

    def positions(self) -> dict[int, int | None]: ...

    def commit(self, offsets: Mapping[int, int | None]) -> None:
        """Commit offsets for the given partitions, leaving the others unchanged."""


class StoredGroup:
    """A consumer group for a file-backed topic. `store` has one directory per group and topic."""

    def __init__(self, spark: SparkSession, store: str, group: str, topic: str):
        self._note = StateFile(
            spark, f"{store}/{partition_name(['group', 'topic'], [group, topic])}"
        )

    def positions(self) -> dict[int, int | None]:
        return {
            int(partition): offset for partition, offset in self._note.read().items()
        }

    def commit(self, offsets: Mapping[int, int | None]) -> None:
        self._note.write(self.positions() | dict(offsets))


class KafkaGroup:
    """A Kafka consumer group, accessed through the JVM client bundled with Spark's connector."""

    def __init__(
        self, spark: SparkSession, client_config: Mapping[str, str], topic: str
    ):
        self._jvm = spark._jvm
        self._topic = topic
        self._settings = {
            **client_config,
            "enable.auto.commit": "false",
            "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
            "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
        }

    def end_offsets(self) -> dict[int, int]:
        """Return each partition's end offset, i.e. the offset its next message will get."""
        with self._consumer() as (consumer, partitions):
            offsets = consumer.endOffsets(set(partitions.values()))
            return {
                partition_id: offsets.get(tp) for partition_id, tp in partitions.items()
            }

    def positions(self) -> dict[int, int | None]:
        with self._consumer() as (consumer, partitions):
            committed = consumer.committed(set(partitions.values()))
            commits = {
                partition_id: committed.get(tp)
                for partition_id, tp in partitions.items()
            }
            return {
                partition_id: commit.offset()
                for partition_id, commit in commits.items()
                if commit
            }

    def commit(self, offsets: Mapping[int, int | None]) -> None:
        offset_cls = getattr(
            self._jvm, "org.apache.kafka.clients.consumer.OffsetAndMetadata"
        )
        with self._consumer() as (consumer, partitions):
            consumer.commitSync(
                {
                    partitions[partition_id]: offset_cls(offsets[partition_id])
                    for partition_id in offsets
                }
            )

    @contextmanager
    def _consumer(self) -> Iterator[tuple[Any, dict[int, Any]]]:
        consumer_cls = getattr(
            self._jvm, "org.apache.kafka.clients.consumer.KafkaConsumer"
        )
        partition_cls = getattr(self._jvm, "org.apache.kafka.common.TopicPartition")
        with closing(consumer_cls(self._settings)) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self._topic)
            ]
            yield consumer, {
                partition_id: partition_cls(self._topic, partition_id)
                for partition_id in partition_ids
            }

"""Quarantine a topic's rejected messages in a dead-letter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate.jobs.base import Job
from tidegate.jobs.settings import TopicSettings
from tidegate.operators.decode import BAD_MESSAGE_REASONS, decode
from tidegate.sources.formats import (
    AD_EVENT,
    INSTANT,
    TOPIC_MESSAGE,
    MessageFormat,
    struct_of,
)
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.sink import AppendSink

_QUARANTINE_SCHEMA = StructType([*TOPIC_MESSAGE, *struct_of(event_time=INSTANT)])


def add_quarantine(
    job: Job, path: str, include_bad_messages: bool = True
) -> PartitionedTable:
    """Route a job's rejected messages to a quarantine table partitioned by `reason`.

    The envelope and payload are preserved, so the table can be replayed as a topic.
    """
    table = PartitionedTable(job.spark, path, _QUARANTINE_SCHEMA, ["reason"])
    table.files.make_folder(table.path)
    job.flow.route(
        AppendSink(table, job.flow.state_folder("quarantine")),
        takes=lambda problem: problem is not None
        and (include_bad_messages or problem not in BAD_MESSAGE_REASONS),
        select=lambda df: df.withColumnRenamed("problem", "reason"),
    )
    return table


class DeadLetters(Job):
    """Stores only a topic's rejected messages. Runs alongside an ingestion job that skips them."""

    def __init__(
        self,
        spark: SparkSession,
        settings: TopicSettings,
        message_format: MessageFormat = AD_EVENT,
    ):
        super().__init__(spark, settings)
        self._format = message_format.keeping()
        self.quarantine = add_quarantine(self, settings.path)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages, self._format).filter("problem IS NOT NULL")

"""Archive raw records from a sharded stream in a table that outlives the stream's retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.time_layout import HOURLY
from tidegate.jobs.base import Job
from tidegate.jobs.settings import StreamSettings
from tidegate.sources.formats import STREAM_RECORD
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.sink import AppendSink


class RecordIngest(Job):
    """Ingest raw records, unmodified, into a table partitioned by arrival hour.

    The table is append-only, so its path can replace the stream as another job's source.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.table = PartitionedTable(spark, settings.path, STREAM_RECORD, HOURLY.keys)
        self.flow.route(AppendSink(self.table, self.flow.state_folder("table")))

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.withColumns(HOURLY.values("arrived_at"))

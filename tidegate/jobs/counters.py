"""Jobs that aggregate a topic into counts instead of storing its events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.functions.clock import MINUTE, period_start_epoch, period_start
from tidegate.functions.time_layout import DAILY, MINUTELY
from tidegate.jobs.base import Job
from tidegate.jobs.settings import StreamSettings, TopicSettings
from tidegate.operators.decode import decode, is_bad_message
from tidegate.sources.formats import (
    AD_EVENT,
    TOPIC_POSITION,
    MessageFormat,
    producer_key_column,
)
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.flow import has_no_problem
from tidegate.streaming.hot_keys import HotKeySink
from tidegate.streaming.totals import AdCountsSink, TotalsSink


class DecodeQuality(Job):
    """Counts bad messages, and messages with and without an event time, per arrival minute."""

    def __init__(
        self,
        spark: SparkSession,
        settings: TopicSettings,
        message_format: MessageFormat = AD_EVENT,
    ):
        super().__init__(spark, settings)
        self._format = message_format.keeping()
        schema = (
            "minute_start timestamp, n_messages bigint, n_bad bigint, n_timed bigint"
        )
        self._table = PartitionedTable(spark, settings.path, schema, DAILY.keys)
        aggregations = dict.fromkeys(["n_messages", "n_bad", "n_timed"], F.sum)
        sink = TotalsSink(self._table, self.flow.state_folder("counts"), aggregations)
        self.flow.route(sink, select=self._count)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages, self._format).select(
            *TOPIC_POSITION.names, "arrived_at", "problem"
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read().selectExpr(
            "minute_start",
            "n_messages",
            "n_bad",
            "n_messages - n_bad - n_timed AS n_untimed",
            "n_timed",
            "n_bad / n_messages AS bad_share",
        )

    @staticmethod
    def _count(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(
            period_start("arrived_at", MINUTE).alias("minute_start")
        ).agg(
            F.count("*").alias("n_messages"),
            F.count_if(is_bad_message()).alias("n_bad"),
            F.count_if(F.isnull("problem")).alias("n_timed"),
        )
        return counts_df.withColumns(DAILY.values("minute_start"))


class AdCounts(Job):
    """Counts ad events and distinct event IDs by event-time minute and ad type."""

    def __init__(self, spark: SparkSession, settings: TopicSettings):
        super().__init__(spark, settings)
        self._sink = AdCountsSink(
            spark, settings.path, self.flow.state_folder("counts")
        )
        self.flow.route(self._sink, takes=has_no_problem)

    def prepare(self, messages: DataFrame) -> DataFrame:
        decoded_df = decode(messages, AD_EVENT.keeping("uuid"))
        minute = period_start_epoch("event_time", MINUTE).alias("minute")
        with_partitions_df = decoded_df.withColumns(MINUTELY.values("event_time"))
        return with_partitions_df.select(
            *TOPIC_POSITION.names, "uuid", "ad_type", minute, *MINUTELY.keys, "problem"
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._sink.table.read().select(self._sink.table.columns.names)


class HotKeys(Job):
    """Tracks the most frequent producer keys of a topic or a sharded stream in `summary`."""

    def __init__(self, spark: SparkSession, settings: TopicSettings | StreamSettings):
        super().__init__(spark, settings)
        self.summary = HotKeySink(spark, self.flow.state_folder("hot_keys"))
        self.flow.route(self.summary)

    def prepare(self, messages: DataFrame) -> DataFrame:
        keyed_df = messages.drop("payload").withColumnRenamed(
            producer_key_column(messages.schema), "key"
        )
        return keyed_df.dropna(subset="key")

"""Ingest JSON events from a topic into a table partitioned by event time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.functions.clock import MINUTE, WATERMARK_DELAY_SECONDS
from tidegate.functions.time_layout import HOURLY, MINUTELY, TimeLayout
from tidegate.jobs.base import Job
from tidegate.jobs.dead_letters import add_quarantine
from tidegate.jobs.settings import SettingsError, TopicSettings, required
from tidegate.operators.decode import (
    declared_columns,
    decode,
    decode_strict,
    decode_with_repairs,
)
from tidegate.sources.formats import (
    AD_EVENT,
    DEVICE_EVENT,
    TOPIC_POSITION,
    MessageFormat,
    struct_of,
    working_name,
)
from tidegate.sources.positions import StartPosition
from tidegate.storage.catalog import CatalogTable
from tidegate.storage.ledger import StateFile
from tidegate.storage.partitions import partition_name
from tidegate.storage.sized_writer import TARGET_FILE_BYTES, estimate_row_bytes
from tidegate.storage.table import PartitionedTable
from tidegate.storage.versioned import VersionedTable
from tidegate.streaming.buckets import BucketSink
from tidegate.streaming.flow import BatchReport, has_no_problem
from tidegate.streaming.partition_commit import PartitionCommitSink
from tidegate.streaming.rollup import DailyRollup
from tidegate.streaming.source_table import register_source_table, select_valid_events
from tidegate.streaming.watermark import WatermarkStrategy

# Quarantine reason for messages whose event time is too far ahead of arrival (clock skew).
FUTURE_REASON = "future"

DECODERS = {
    "skip": decode,
    "fail": decode_strict,
    "quarantine": decode,
    "repair": decode_with_repairs,
}


@dataclass(frozen=True, kw_only=True)
class TableIngestSettings(TopicSettings):
    """Settings for ingesting into a time-partitioned table.

    on_bad_message: `skip` the message, `fail` the job, `quarantine` the message, or `repair` it if
        possible and quarantine it otherwise. Messages without an event time are always quarantined.
    source_table: name under which the typed stream is registered for SQL queries.
    added_fields: DDL for fields that extend the declared schema, e.g. `placement string`. They
        are added as columns if the table already exists.
    follow_slowest: derive the watermark from the slowest topic partition, unless it has been idle
        for `idle_seconds`; see `WatermarkStrategy`.
    commit_delay_seconds: time from a partition's start until it is due for commit. Defaults to
        the partition's duration.
    max_clock_lead_seconds: quarantine messages whose event time exceeds their arrival time by more
        than this, so that clock skew cannot commit partitions early.
    event_id: deduplicate messages that have this field set and are identical in all fields.
    keep_position: also store each message's topic partition and offset.
    versioned: never replace a file that readers may have listed; see `VersionedTable`.
    """

    consumer_group: str = required()
    table: str
    catalog: str | None = None
    database: str | None = None
    source_table: str | None = None
    on_bad_message: str = "skip"
    quarantine_path: str | None = None
    added_fields: str | None = None
    zone: str = "UTC"
    watermark_delay_seconds: int = WATERMARK_DELAY_SECONDS
    follow_slowest: bool = False
    idle_seconds: int | None = None
    commit_delay_seconds: int | None = None
    max_clock_lead_seconds: int | None = None
    success_markers: bool = False
    event_id: str | None = None
    keep_position: bool = False
    versioned: bool = False
    target_file_bytes: int = TARGET_FILE_BYTES

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_one_of("on_bad_message", *DECODERS)
        if self.catalog:
            self._require("database")
        if self.event_id and self.keep_position:
            raise SettingsError(
                "with keep_position no two rows are equal, so event_id has no use"
            )

    def table_name(self) -> str:
        return ".".join(filter(None, [self.catalog, self.database, self.table]))


class TableIngest(Job):
    """Decode a topic, derive event time, and commit each partition once the watermark passes it.

    `table` exposes the committed partitions, `sink` holds the open ones, and `quarantine` stores
    rejected messages with their topic position and `reason`.
    """

    declared_format: MessageFormat
    utc_layout: TimeLayout
    settings: TableIngestSettings

    def __init__(
        self,
        spark: SparkSession,
        settings: TableIngestSettings,
        start: StartPosition | None = None,
    ):
        super().__init__(spark, settings, start)
        added_fields = (
            StructType.fromDDL(settings.added_fields)
            if settings.added_fields
            else StructType()
        )
        self.message_format = self.declared_format.with_fields(added_fields)
        self.layout = self.utc_layout.in_zone(settings.zone)
        self.table = self._declare_table(added_fields)
        internal_schema = struct_of(
            **{working_name(field.name): field.dataType for field in self.table.columns}
        )
        self.sink = PartitionCommitSink(
            self.table,
            self.layout,
            self.flow.state_folder("table"),
            policies=[self.table.mark] if settings.success_markers else [],
            watermark=WatermarkStrategy(
                settings.watermark_delay_seconds,
                settings.follow_slowest,
                settings.idle_seconds,
                self.backlog,
            ),
            commit_delay_seconds=settings.commit_delay_seconds,
            event_id=settings.event_id,
            row_size=estimate_row_bytes(internal_schema),
        )
        output_columns = [*declared_columns(self.table.columns), *self.layout.keys]
        self.flow.route(
            self.sink, takes=has_no_problem, select=lambda df: df.select(output_columns)
        )
        if self.group:
            group_partition = partition_name(["group"], [settings.consumer_group])
            self._left_open = StateFile(
                spark, f"{self.table.path}/_open/{group_partition}"
            )
            self.sink.take_over(self._left_open.read())

        quarantine_path = (
            settings.quarantine_path or f"{self.table.path}/_rejected/messages"
        )
        quarantine_bad_messages = settings.on_bad_message in ("quarantine", "repair")
        self.quarantine = add_quarantine(self, quarantine_path, quarantine_bad_messages)

    def prepare(self, messages: DataFrame) -> DataFrame:
        df = DECODERS[self.settings.on_bad_message](messages, self.message_format)
        if (max_lead := self.settings.max_clock_lead_seconds) is not None:
            is_future = (
                F.unix_seconds("event_time") - F.unix_seconds("arrived_at") > max_lead
            )
            df = df.withColumn(
                "problem", F.coalesce("problem", F.when(is_future, FUTURE_REASON))
            )
        # Only rejected rows need the raw message; nulling it elsewhere halves the batch size.
        raw_columns = {
            name: F.expr(f"nvl2(problem, {name}, NULL)")
            for name in ("msg_key", "payload")
        }
        position_names = TOPIC_POSITION.names if self.settings.keep_position else []
        position_columns = {working_name(name): F.col(name) for name in position_names}
        return df.withColumns(
            raw_columns | position_columns | self.layout.values("event_time")
        )

    def drain(self) -> list[str]:
        """Commit the remaining open partitions after the job has stopped permanently."""
        drained = self.sink.drain()
        if drained and self.group:
            self._left_open.write(self.sink.unfinished())
        return drained

    def _hand_over(self, report: BatchReport) -> None:
        self._left_open.write(self.sink.unfinished())
        super()._hand_over(report)

    def _read_source(self) -> DataFrame:
        messages = super()._read_source()
        if name := self.settings.source_table:
            decoded = DECODERS[self.settings.on_bad_message](
                messages, self.message_format
            )
            delay = self.settings.watermark_delay_seconds
            register_source_table(
                select_valid_events(decoded, self.message_format), name, delay
            )
        return messages

    def _stored_columns(self, added_fields: StructType) -> StructType:
        position_fields = TOPIC_POSITION if self.settings.keep_position else []
        return StructType(
            [*self.declared_format.fields, *position_fields, *added_fields]
        )

    def _declare_table(self, added_fields: StructType) -> PartitionedTable:
        settings = self.settings
        schema = self._stored_columns(added_fields)
        names = [name.lower() for name in (*schema.names, *self.layout.keys)]
        if invalid := sorted(
            {name for name in names if names.count(name) > 1 or name[:2] == "__"}
        ):
            raise SettingsError(
                f"the table needs another name for its column {', '.join(invalid)}"
            )
        catalog_table = CatalogTable(self.spark, settings.table_name())
        is_new = not catalog_table.exists()
        if added_fields and not is_new:
            catalog_table.add_columns(added_fields)
        table = (VersionedTable if settings.versioned else PartitionedTable).declare(
            self.spark,
            catalog_table.name,
            settings.path,
            schema,
            self.layout.keys,
            target_bytes=settings.target_file_bytes,
            zone=settings.zone,
        )
        if is_new:
            # An in-memory catalog loses the table on restart; all partitions on disk are committed.
            table.register(table.partitions())
        return table


@dataclass(frozen=True, kw_only=True)
class AdLogSettings(TableIngestSettings):
    """Settings for `AdLogIngest`."""

    catalog: str = required()
    database: str = required()

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_roll_within(MINUTE)


class AdLogIngest(TableIngest):
    """Ingest leniently decoded ad events into minute partitions committed to the catalog."""

    declared_format = AD_EVENT
    utc_layout = MINUTELY


@dataclass(frozen=True, kw_only=True)
class DeviceHourlySettings(TableIngestSettings):
    """Settings for `DeviceHourlyIngest`.

    bucket_path: also write events with a non-null name under this path, one directory per name.
    summary_path: also maintain a daily rollup of the committed hourly partitions at this path.
    """

    on_bad_message: str = "fail"
    success_markers: bool = True
    bucket_path: str | None = None
    summary_path: str | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_roll_within(10 * MINUTE)
        if self.summary_path and not self.success_markers:
            raise SettingsError("summary_path needs success_markers")


class DeviceHourlyIngest(TableIngest):
    """Ingest strictly decoded device events into hourly partitions with success markers."""

    declared_format = DEVICE_EVENT
    utc_layout = HOURLY

    def __init__(
        self,
        spark: SparkSession,
        settings: DeviceHourlySettings,
        start: StartPosition | None = None,
    ):
        super().__init__(spark, settings, start)
        self.buckets: BucketSink | None = None
        self.rollup: DailyRollup | None = None
        if settings.bucket_path:
            self.buckets = BucketSink(
                spark,
                settings.bucket_path,
                self.message_format.fields,
                self.flow.state_folder("buckets"),
                target_bytes=settings.target_file_bytes,
            )
            event_columns = declared_columns(self.message_format.fields)
            self.flow.route(
                self.buckets,
                select=lambda df: df.filter("name IS NOT NULL").select(event_columns),
            )
        if settings.summary_path:
            self.rollup = DailyRollup(self.table, settings.summary_path)
            self.sink.policies.append(self.rollup.after_commit)

"""Register a topic definition in the catalog so that any session can query or ingest it by name."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate.execution import create_local_df
from tidegate.functions.clock import WATERMARK_DELAY_SECONDS
from tidegate.functions.time_layout import LAYOUTS
from tidegate.jobs.declared_ingest import DeclaredIngest, DeclaredSettings
from tidegate.jobs.settings import open_topic
from tidegate.jobs.table_ingest import DECODERS
from tidegate.sources.formats import TOPIC_MESSAGE, MessageFormat
from tidegate.sources.positions import StartPosition
from tidegate.storage.catalog import CatalogTable
from tidegate.storage.versioned import open_table
from tidegate.streaming.source_table import select_valid_events

_SOURCE_PROPERTY = "tidegate.source"


@dataclass(frozen=True, kw_only=True)
class CatalogSource:
    """Connection and decoding settings for a topic; see `DeclaredSettings` for the fields.

    Connector options are excluded because they may contain credentials.
    """

    source: str
    consumer_group: str
    fields: str
    time_field: str
    brokers: str | None = None
    on_bad_message: str = "skip"
    watermark_delay_seconds: int = WATERMARK_DELAY_SECONDS

    def declare(self, spark: SparkSession, name: str) -> None:
        """Register the definition as an empty view with the event schema, unless one exists."""
        events_df = self._events(create_local_df(spark, [], TOPIC_MESSAGE))
        CatalogTable(spark, name).create_empty_view(
            events_df.schema, {_SOURCE_PROPERTY: json.dumps(asdict(self))}
        )

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Self:
        properties = CatalogTable(spark, name).properties()
        if _SOURCE_PROPERTY not in properties:
            raise ValueError(f"{name} is not a source table")
        return cls(**json.loads(properties[_SOURCE_PROPERTY]))

    def read(self, spark: SparkSession, **connector_options: str) -> DataFrame:
        """Stream typed events from the earliest offset, with the configured watermark."""
        topic = open_topic(
            self.source, self.brokers, self.consumer_group, connector_options
        )
        events_df = self._events(topic.read(spark, StartPosition()))
        return events_df.withWatermark(
            "event_time", f"{self.watermark_delay_seconds} seconds"
        )

    def _events(self, messages: DataFrame) -> DataFrame:
        message_format = MessageFormat(StructType.fromDDL(self.fields), self.time_field)
        return select_valid_events(
            DECODERS[self.on_bad_message](messages, message_format), message_format
        )


def build_catalog_ingest(
    spark: SparkSession, source_name: str, target_name: str, **options: Any
) -> DeclaredIngest:
    """Build an ingestion job from the names of a source table and a time-partitioned target."""
    target_table = open_table(spark, target_name)
    period_by_keys = {tuple(layout.keys): period for period, layout in LAYOUTS.items()}
    settings = DeclaredSettings(
        **asdict(CatalogSource.named(spark, source_name)) | options,
        table=target_name,
        path=target_table.path,
        period=period_by_keys.get(tuple(target_table.keys)),
        zone=target_table.zone,
        versioned=target_table.is_versioned,
    )
    return DeclaredIngest(spark, settings)

"""Ingest a topic into time partitions, with a user-defined message schema and target table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.execution import create_local_df
from tidegate.functions.time_layout import LAYOUTS
from tidegate.jobs.settings import SettingsError
from tidegate.jobs.table_ingest import TableIngest, TableIngestSettings
from tidegate.sources.formats import (
    TOPIC_MESSAGE,
    RESERVED_COLUMNS,
    MessageFormat,
    working_name,
)
from tidegate.sources.positions import StartPosition


@dataclass(frozen=True, kw_only=True)
class DeclaredSettings(TableIngestSettings):
    """Settings for `DeclaredIngest`.

    fields: DDL for a message's string and integer fields, e.g. `user string, clicks int, at bigint`.
    time_field: the field that holds the event time in epoch milliseconds.
    period: the partition granularity: `day`, `hour` or `minute`.
    select: a SQL select list that defines the table's columns from the fields, the message envelope
        and `event_time`. A field shadows any other column of the same name. By default the fields
        are stored unchanged.
    """

    fields: str
    time_field: str
    period: str = "hour"
    select: str | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_one_of("period", *LAYOUTS)
        if self.select and (self.added_fields or self.keep_position):
            raise SettingsError(
                "select names all columns; drop added_fields and keep_position"
            )


class DeclaredIngest(TableIngest):
    """Ingests flat events into day, hour or minute partitions, with an optional SQL projection."""

    settings: DeclaredSettings

    def __init__(
        self,
        spark: SparkSession,
        settings: DeclaredSettings,
        start: StartPosition | None = None,
    ):
        schema = StructType.fromDDL(settings.fields)
        self.declared_format = MessageFormat(schema, settings.time_field)
        self.utc_layout = LAYOUTS[settings.period]
        super().__init__(spark, settings, start)

    def prepare(self, messages: DataFrame) -> DataFrame:
        if not self.settings.select:
            return super().prepare(messages)
        projected_df = self._with_selection(messages)
        columns = {
            working_name(name): F.col("_selected")[name]
            for name in self.table.columns.names
        }
        return projected_df.withColumns(columns).drop("_selected")

    def _stored_columns(self, added_fields: StructType) -> StructType:
        if not self.settings.select:
            return super()._stored_columns(added_fields)
        empty_df = self._with_selection(create_local_df(self.spark, [], TOPIC_MESSAGE))
        schema = empty_df.schema["_selected"].dataType.toNullable()
        reserved_names = (RESERVED_COLUMNS & set(empty_df.columns)) - set(
            self.message_format.fields.names
        )
        if conflicts := sorted(reserved_names.intersection(schema.names)):
            raise SettingsError(
                f"select must give another name to {', '.join(conflicts)}"
            )
        return schema

    def _with_selection(self, messages: DataFrame) -> DataFrame:
        df = super().prepare(messages).withColumn("__is_good", F.isnull("problem"))
        field_aliases = {
            working_name(name): name for name in self.message_format.fields.names
        }
        shadowed_aliases = {
            name.lower(): f"__hidden_{name}" for name in field_aliases.values()
        }
        renamed_df = df.toDF(
            *((shadowed_aliases | field_aliases).get(name, name) for name in df.columns)
        )
        projection = F.expr(f"if(__is_good, struct({self.settings.select}), NULL)")
        return renamed_df.select("*", projection).toDF(*df.columns, "_selected")

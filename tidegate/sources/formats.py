"""Schemas for message payloads and their envelopes."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
INSTANT = TimestampType()

# Columns that a decoded message has in addition to its payload fields.
RESERVED_COLUMNS = frozenset(
    (
        "topic_partition",
        "topic_offset",
        "shard_id",
        "sequence_no",
        "arrived_at",
        "msg_key",
    )
    + (
        "partition_key",
        "payload",
        "problem",
        "reason",
        "event_time",
        "logday",
        "h",
        "m",
    )
)


def working_name(field: str) -> str:
    """Return a field's column name in a decoded message, prefixed if the name is reserved."""
    is_reserved = field.lower() in RESERVED_COLUMNS or field.startswith("_")
    return f"_field_{field}" if is_reserved else field


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class MessageFormat:
    """A flat JSON schema of string and integer fields. `time_field` holds epoch milliseconds."""

    fields: StructType
    time_field: str | None = None

    def __post_init__(self) -> None:
        for field in self.fields:
            if not isinstance(field.dataType, StringType | IntegralType):
                raise ValueError(
                    f"the field {field.name} is neither text nor an integer"
                )
        if self.time_field and self.time_field not in [
            f.name for f in self.integer_fields
        ]:
            raise ValueError(
                f"the time field {self.time_field} is not a declared integer field"
            )

    @property
    def integer_fields(self) -> list[StructField]:
        return [
            field for field in self.fields if isinstance(field.dataType, IntegralType)
        ]

    @property
    def text_fields(self) -> list[StructField]:
        return [
            field for field in self.fields if isinstance(field.dataType, StringType)
        ]

    def with_fields(self, extra_fields: StructType) -> MessageFormat:
        """Return a copy with the given fields appended."""
        return replace(self, fields=StructType([*self.fields, *extra_fields]))

    def keeping(self, *text_fields: str) -> MessageFormat:
        """Prune all other string fields. The result accepts the same messages but parses faster."""
        int_fields = self.integer_fields
        selected_fields = [
            field
            for field in self.fields
            if field in int_fields or field.name in text_fields
        ]
        return replace(self, fields=StructType(selected_fields))


AD_EVENT = MessageFormat(
    struct_of(uuid=TEXT, date=TEXT, ad_type=INT, ad_type_name=TEXT, timestamp=BIGINT),
    "timestamp",
)
DEVICE_EVENT = MessageFormat(struct_of(deviceId=TEXT, name=TEXT, ctime=BIGINT), "ctime")
DEVICE_RECORD = MessageFormat(struct_of(deviceId=TEXT, name=TEXT))

TOPIC_POSITION = struct_of(topic_partition=BIGINT, topic_offset=BIGINT)
TOPIC_MESSAGE = StructType(
    [*TOPIC_POSITION, *struct_of(arrived_at=INSTANT, msg_key=TEXT, payload=TEXT)]
)
STREAM_RECORD = struct_of(
    shard_id=TEXT,
    sequence_no=BIGINT,
    arrived_at=INSTANT,
    partition_key=TEXT,
    payload=BinaryType(),
)


def producer_key_column(envelope: StructType) -> str:
    """Return the name of the producer key column in a topic or sharded stream envelope."""
    return "msg_key" if "msg_key" in envelope.names else "partition_key"

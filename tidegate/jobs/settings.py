"""Job settings, built in code or parsed from a string mapping such as command-line arguments."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from typing import Any, Self, get_args, get_type_hints

from pyspark.sql import SparkSession

from tidegate.sources.base import Source
from tidegate.sources.brokers import HostedStream, KafkaTopic
from tidegate.sources.file_logs import UNLIMITED_FILE_AGE, FileLog, TextLines
from tidegate.sources.formats import STREAM_RECORD, TOPIC_MESSAGE
from tidegate.sources.groups import ConsumerGroup, StoredGroup
from tidegate.sources.positions import TRIM_HORIZON, StartPosition

_BOOLEAN_VALUES = {"true": True, "false": False}


class SettingsError(ValueError):
    """Raised when a job parameter is missing, unknown or invalid. The message names it."""


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Settings common to all jobs: source, output path, checkpoint location and trigger interval.

    `path` can be on any Hadoop file system. The checkpoint defaults to a hidden directory under it.
    """

    source: str
    path: str
    checkpoint: str | None = None
    trigger_seconds: int = 10

    def __post_init__(self) -> None:
        self._require(*(f.name for f in fields(self) if f.default is MISSING))

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build settings from a mapping, converting strings to each parameter's declared type."""
        type_hints = get_type_hints(cls)
        if unknown := sorted(set(values) - set(type_hints)):
            raise SettingsError(f"unknown parameter: {', '.join(unknown)}")
        required_placeholders = {
            f.name: None for f in fields(cls) if f.default is MISSING
        }
        provided = {
            name: _convert_setting(name, value, type_hints[name])
            for name, value in values.items()
            if value is not None
        }
        return cls(**required_placeholders | provided)

    def checkpoint_folder(self) -> str:
        return self.checkpoint or f"{self.path.rstrip('/')}/_checkpoint"

    def _json_object(self, name: str) -> dict[str, Any]:
        try:
            return dict(json.loads(getattr(self, name) or "{}").items())
        except (ValueError, AttributeError):
            raise SettingsError(f"{name} must be a JSON object") from None

    def _require(self, *names: str) -> None:
        if missing := [name for name in names if getattr(self, name) in (None, "")]:
            raise SettingsError(f"missing parameter: {', '.join(missing)}")

    def _require_one_of(self, name: str, *choices: str) -> None:
        if getattr(self, name) not in choices:
            raise SettingsError(f"{name} must be one of {', '.join(choices)}")

    def _require_roll_within(self, seconds: int) -> None:
        if self.trigger_seconds > seconds:
            raise SettingsError(
                f"trigger_seconds must not exceed {seconds}: batches roll files"
            )


@dataclass(frozen=True, kw_only=True)
class LogSettings(Settings):
    """Settings for a job that reads a replayable log from a given start position.

    start_position: TRIM_HORIZON, LATEST, or AT_TIMESTAMP with a `start_time`.
    max_batch_bytes: maximum bytes to read per batch from a file-based log.
    max_file_age: ignore and stop tracking log files that are this much older than the newest
        file, e.g. `7d`.
    source_options: additional connector options, such as credentials, as a JSON object.
    """

    start_position: str = TRIM_HORIZON
    start_time: str | None = None
    max_batch_bytes: int | None = None
    max_file_age: str = UNLIMITED_FILE_AGE
    source_options: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        super().__post_init__()
        self.start()
        self._json_object("source_options")

    def start(self) -> StartPosition:
        try:
            return StartPosition.parse(self.start_position, self.start_time)
        except ValueError as error:
            raise SettingsError(str(error)) from None

    def _file_limits(self) -> dict[str, Any]:
        return {
            "max_batch_bytes": self.max_batch_bytes,
            "max_file_age": self.max_file_age,
        }


@dataclass(frozen=True, kw_only=True)
class TopicSettings(LogSettings):
    """Settings for a job that reads a topic.

    `source` is a Kafka topic if `brokers` is set, otherwise the path of a file-based topic.

    start_offsets: offsets at which to resume from a previous consumer, as a JSON object keyed by
        topic partition, where null means the earliest offset. Overrides `start_position`.
    consumer_group: unless `start_offsets` is set, a new checkpoint starts from this group's
        committed offsets, if any. Offsets are committed after each batch is written.
    group_store: directory that stores group offsets for a file-based topic; Kafka stores its own.
    """

    brokers: str | None = None
    consumer_group: str | None = None
    start_offsets: str | None = None
    group_store: str | None = None

    def start(self) -> StartPosition:
        if offsets := self._json_object("start_offsets"):
            return StartPosition.at_offsets({int(key): offsets[key] for key in offsets})
        return super().start()

    def open_source(self) -> Source:
        options = self._json_object("source_options")
        limits = self._file_limits()
        return open_topic(
            self.source, self.brokers, self.consumer_group, options, **limits
        )

    def open_group(self, spark: SparkSession) -> ConsumerGroup | None:
        """Return the job's consumer group, or None if no group or offset store is configured."""
        if self.consumer_group and self.brokers:
            return self.open_source().group(spark)
        if self.consumer_group and self.group_store:
            topic = self.source.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
            return StoredGroup(spark, self.group_store, self.consumer_group, topic)
        return None

    def checkpoint_folder(self) -> str:
        """Return the checkpoint directory, which defaults to one per consumer group."""
        if self.checkpoint or not self.consumer_group:
            return super().checkpoint_folder()
        return f"{super().checkpoint_folder()}-{self.consumer_group}"


@dataclass(frozen=True, kw_only=True)
class StreamSettings(LogSettings):
    """Settings for a job that reads a sharded stream.

    `source` is a hosted stream if `connector` is set. Otherwise it is a path to Parquet files of
    stream records, or to line-delimited files if `source_format` is `text`.

    record_columns: a JSON object that maps any of shard_id, sequence_no, arrived_at,
        partition_key and payload to a SQL expression over the connector's columns.
    """

    source_format: str = "parquet"
    connector: str | None = None
    region: str | None = None
    record_columns: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_one_of("source_format", "parquet", "text")
        if self.connector:
            self._require("region")

    def open_source(self) -> Source:
        if self.connector:
            return HostedStream(
                self.connector,
                self.source,
                self.region,
                self.access_key,
                self.secret_key,
                record_columns=self._json_object("record_columns"),
                extra_options=self._json_object("source_options"),
            )
        if self.source_format == "text":
            return TextLines(self.source, **self._file_limits())
        return FileLog(self.source, STREAM_RECORD, **self._file_limits())


def open_topic(
    source: str,
    brokers: str | None,
    group: str | None,
    options: Mapping[str, str],
    **limits: Any,
) -> Source:
    """Return a Kafka source with `options` if `brokers` is set, or a file source with `limits`."""
    if brokers:
        return KafkaTopic(brokers, source, group, options)
    return FileLog(source, TOPIC_MESSAGE, **limits)


def required() -> Any:
    """Mark an inherited dataclass field as required."""
    return field()


def _convert_setting(name: str, value: Any, annotation: Any) -> Any:
    allowed_types = get_args(annotation) or (annotation,)
    if not isinstance(value, str) or str in allowed_types:
        return value
    try:
        return _BOOLEAN_VALUES[value.lower()] if bool in allowed_types else int(value)
    except (KeyError, ValueError):
        raise SettingsError(f"{name} cannot be {value!r}") from None

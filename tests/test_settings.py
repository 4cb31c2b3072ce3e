from __future__ import annotations

import json

import pytest

from tests.compare import to_row_tuples
from tests.logs import utc_time, epoch_millis
from tidegate.execution import create_local_df
from tidegate.jobs.bucket_ingest import BucketSettings
from tidegate.jobs.generated import GeneratedSettings
from tidegate.jobs.settings import SettingsError, StreamSettings, TopicSettings
from tidegate.jobs.table_ingest import AdLogSettings, DeviceHourlySettings
from tidegate.jobs.upsert import UpsertSettings
from tidegate.session import session_settings
from tidegate.sources.brokers import KafkaTopic
from tidegate.sources.formats import TOPIC_MESSAGE
from tidegate.sources.positions import StartPosition

REQUIRED_SETTINGS = {
    AdLogSettings: ["source", "consumer_group", "catalog", "database", "table", "path"],
    DeviceHourlySettings: ["source", "consumer_group", "table", "path"],
    BucketSettings: ["source", "start_position", "path"],
    UpsertSettings: ["source", "table", "path"],
    GeneratedSettings: ["source", "table", "path", "n_events"],
}


def build_settings(settings_class, **changes):
    defaults = {"start_position": "latest", "n_events": "5"}
    required_params = {
        name: defaults.get(name, "x") for name in REQUIRED_SETTINGS[settings_class]
    }
    return settings_class.from_mapping(required_params | changes)


@pytest.mark.parametrize("settings_class", REQUIRED_SETTINGS)
def test_missing_parameter_error_includes_parameter_name(settings_class):
    for name in REQUIRED_SETTINGS[settings_class]:
        with pytest.raises(SettingsError, match=f"missing parameter: {name}$"):
            build_settings(settings_class, **{name: None})


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"tabel": "x"}, "unknown parameter: tabel"),
        ({"trigger_seconds": "soon"}, "trigger_seconds"),
        ({"trigger_seconds": "61"}, "must not exceed 60"),
        ({"on_bad_message": "guess"}, "on_bad_message"),
        ({"start_position": "middle"}, "unknown start position"),
        ({"start_position": "AT_TIMESTAMP"}, "needs a start_time"),
        ({"source_options": "a=b"}, "source_options"),
    ],
)
def test_invalid_parameters_are_rejected(changes, complaint):
    with pytest.raises(SettingsError, match=complaint):
        build_settings(AdLogSettings, **changes)


def test_defaults_and_conversions():
    assert [
        build_settings(settings_class).trigger_seconds
        for settings_class in list(REQUIRED_SETTINGS)[:3]
    ] == [10, 10, 5]
    settings = build_settings(DeviceHourlySettings, versioned="TRUE", idle_seconds="30")
    assert (settings.versioned, settings.idle_seconds) == (True, 30)
    assert (
        build_settings(AdLogSettings, path="s3a://b/t/").checkpoint_folder()
        == "s3a://b/t/_checkpoint-x"
    )


def test_start_positions():
    noon_position = StartPosition("AT_TIMESTAMP", utc_time("12:00"))
    assert (
        StartPosition.parse("at_Timestamp", "2024-10-27T14:00:00.000+02:00")
        == noon_position
    )
    assert StartPosition.parse("AT_TIMESTAMP", "1730030400.0") == noon_position
    assert StartPosition.parse("latest", "not even a time") == StartPosition("LATEST")
    offset_settings = build_settings(
        AdLogSettings, start_offsets='{"0": 17, "1": null}'
    )
    assert offset_settings.start() == StartPosition.at_offsets({0: 17, 1: None})


def test_kafka_options():
    settings = TopicSettings(
        source="ads",
        path="p",
        brokers="broker:9092",
        consumer_group="g",
        source_options='{"kafka.security.protocol": "SSL"}',
    )
    topic = settings.open_source()
    assert topic.options(StartPosition(), n_cores=4).items() >= {
        ("kafka.bootstrap.servers", "broker:9092"),
        ("subscribe", "ads"),
        ("groupIdPrefix", "g"),
        ("startingOffsets", "earliest"),
        ("minPartitions", "4"),
        ("kafka.security.protocol", "SSL"),
    }
    timestamp_options = topic.options(
        StartPosition("AT_TIMESTAMP", utc_time("12:00")), n_cores=4
    )
    assert timestamp_options["startingTimestamp"] == str(epoch_millis("12:00"))
    offset_options = topic.options(
        StartPosition.at_offsets({0: 17, 1: None}), n_cores=4
    )
    assert json.loads(offset_options["startingOffsets"]) == {"ads": {"0": 17, "1": -2}}


def test_kafka_records_are_converted_to_topic_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = create_local_df(
        spark, [(None, b"{}", 2, 9, utc_time("12:00"))], schema
    )
    messages_df = KafkaTopic.as_messages(records_df)
    assert messages_df.schema == TOPIC_MESSAGE
    assert to_row_tuples(messages_df) == [
        (2, 9, epoch_millis("12:00") * 1000, None, "{}")
    ]


def test_static_credentials_require_both_keys_and_are_hidden_from_repr():
    # Dummy credentials for testing only.
    common_params = {
        "source": "s",
        "path": "p",
        "connector": "c",
        "region": "r",
        "access_key": "made-up",
    }
    access_key_only = StreamSettings(**common_params)
    with_both_keys = StreamSettings(**common_params, secret_key="made-up")
    assert "accessKey" not in access_key_only.open_source().options(StartPosition())
    assert {"accessKey", "secretKey", "region"} <= set(
        with_both_keys.open_source().options(StartPosition())
    )
    assert "made-up" not in repr(with_both_keys) + repr(with_both_keys.open_source())


def test_metastore_uri_enables_hive_catalog():
    assert "spark.sql.catalogImplementation" not in session_settings()
    assert session_settings("thrift://host:9083").items() >= {
        ("spark.sql.catalogImplementation", "hive"),
        ("spark.hadoop.hive.metastore.uris", "thrift://host:9083"),
    }

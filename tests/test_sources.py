"""Tests for consumer groups, catalog source tables and streaming source envelopes."""

from __future__ import annotations

import json
from dataclasses import replace
from types import SimpleNamespace

from tests.compare import assert_same_rows, to_row_tuples
from tests.disk import crash_at_every_step
from tests.logs import ad_payload, utc_time, epoch_millis, record
from tidegate.execution import create_local_df
from tidegate.jobs.bucket_ingest import BucketIngest
from tidegate.jobs.catalog_source import CatalogSource
from tidegate.jobs.record_ingest import RecordIngest
from tidegate.jobs.settings import StreamSettings
from tidegate.jobs.table_ingest import AdLogIngest
from tidegate.plans.common import ad_settings, bucket_settings, job_paths
from tidegate.sources.brokers import HostedStream, KafkaTopic
from tidegate.sources.formats import STREAM_RECORD
from tidegate.sources.groups import StoredGroup
from tidegate.sources.positions import StartPosition


def test_job_without_checkpoint_resumes_from_consumer_group_offsets(work, topic):
    settings = ad_settings(work, topic.path, group_store=work.claim("groups"))
    ingest_group, audit_group = (
        StoredGroup(work.spark, settings.group_store, name, "topic")
        for name in ("ad_ingest", "audit")
    )
    ingest_group.commit({0: 1, 5: 9})
    audit_group.commit({0: 0})
    topic.send(
        ad_payload("10:00", "read before"), ad_payload("10:00", "left open"), "bad"
    )
    AdLogIngest(work.spark, settings).catch_up()
    assert ingest_group.positions() == {0: 3, 5: 9}

    topic.send(ad_payload("10:00", "later"), ad_payload("10:05", "closer"), partition=1)
    new_settings = replace(settings, checkpoint=work.claim("second"))
    assert (
        crash_at_every_step(lambda: AdLogIngest(work.spark, new_settings).catch_up())
        > 3
    )
    stored_df = (
        AdLogIngest(work.spark, new_settings).table.catalog.read().select("uuid")
    )
    assert_same_rows(stored_df, [("left open",), ("later",)])
    assert (ingest_group.positions(), audit_group.positions()) == (
        {0: 3, 1: 2, 5: 9},
        {0: 0},
    )


def test_kafka_partitions_without_offset_start_from_earliest(work, monkeypatch):
    # Stub the brokers' response with synthetic end offsets.
    brokers = SimpleNamespace(end_offsets=lambda: {0: 50, 1: 20, 2: 0})
    monkeypatch.setattr(KafkaTopic, "group", lambda topic, spark: brokers)
    topic = KafkaTopic("broker:9092", "ads", "g")
    options = topic.options(
        topic.in_all_partitions(work.spark, StartPosition.at_offsets({0: 17})), 1
    )
    assert json.loads(options["startingOffsets"]) == {
        "ads": {"0": 17, "1": -2, "2": -2}
    }
    assert "kafka.group.id" not in options

    assert topic.backlog(work.spark, work.root) is None
    for batch_id, offset in ((9, 30), (10, 45)):
        offsets_json = json.dumps({"ads": {"0": offset, "1": 20}})
        work.create_text(f"{work.root}/offsets/{batch_id}", f"v1\n{{}}\n{offsets_json}")
    assert topic.backlog(work.spark, work.root) == {0: 5}


def test_new_session_loads_source_table_by_name(work, topic):
    fields = "uuid string, timestamp bigint"
    source = CatalogSource(
        source=topic.path, consumer_group="g", fields=fields, time_field="timestamp"
    )
    source.declare(work.spark, work.name)
    replace(source, source="elsewhere").declare(work.spark, work.name)
    topic.send(ad_payload("10:00", "a"), "bad")

    new_session = work.spark.newSession()
    loaded_source = CatalogSource.named(new_session, work.name)
    assert loaded_source == source and new_session.table(work.name).isEmpty()
    writer = (
        loaded_source.read(new_session).writeStream.format("memory").queryName("events")
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=work.claim("c")
    ).awaitTermination()
    assert to_row_tuples(new_session.table("events")) == [
        (0, 0, "a", epoch_millis("10:00"), epoch_millis("10:00") * 1000)
    ]


def test_hosted_records_are_mapped_to_stream_record_schema(spark):
    schema = """data binary, partitionKey string, sequenceNumber string,
        approximateArrivalTimestamp timestamp, shard string"""
    df = create_local_df(
        spark, [(b"\xff", "d1", "42", utc_time("12:00"), "s-0")], schema
    )
    stream = HostedStream("connector", "devices", "region")
    assert stream.as_records(df).schema == STREAM_RECORD
    renamed_df = replace(stream, record_columns={"shard_id": "shard"}).as_records(df)
    assert to_row_tuples(renamed_df) == [
        ("s-0", 42, epoch_millis("12:00") * 1000, "d1", b"\xff")
    ]


def test_ingested_records_can_be_replayed_as_stream_source(work, stream):
    settings = StreamSettings(source=stream.path, **job_paths(work, "records"))
    # The invalid UTF-8 payload is synthetic test data.
    stream.send(record("a"), b"\xff\n", b"")
    assert (
        crash_at_every_step(lambda: RecordIngest(work.spark, settings).catch_up()) > 1
    )
    replay_job = BucketIngest(work.spark, bucket_settings(work, settings.path))
    replay_job.catch_up()
    assert_same_rows(
        replay_job.source.snapshot(work.spark), work.spark.read.parquet(stream.path)
    )
    assert_same_rows(
        replay_job.buckets.read().select("name"), [("a",), ("error",), ("error",)]
    )

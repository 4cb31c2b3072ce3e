"""Tests for time-partitioned ingest jobs: committed data, commit timing and crash recovery."""

from __future__ import annotations

import json
import random
from dataclasses import replace

import pytest

from tests.compare import assert_same_rows, to_row_tuples, select
from tests.disk import (
    after_every_step,
    simulate_process_restart,
    crash_at_every_step,
    data_files,
    to_local_path,
    reads_of,
)
from tests.logs import DAY, ad_payload, device_payload, hour_partition, epoch_millis
from tidegate.execution import create_local_df
from tidegate.jobs.backlog import drain_backlog
from tidegate.jobs.declared_ingest import DeclaredIngest, DeclaredSettings
from tidegate.jobs.settings import SettingsError
from tidegate.jobs.table_ingest import AdLogIngest, DeviceHourlyIngest
from tidegate.operators import maintenance
from tidegate.plans.common import ad_settings, device_settings, table_options
from tidegate.storage.catalog import TableMismatchError
from tidegate.streaming.flow import MalformedMessageError


def make_hourly_job(work, topic, **options) -> DeviceHourlyIngest:
    return DeviceHourlyIngest(work.spark, device_settings(work, topic.path, **options))


def ids(df) -> list[str]:
    return sorted(row[0] for row in df.collect())


def test_partition_is_committed_exactly_when_watermark_reaches_its_end(work, topic):
    job = make_hourly_job(work, topic)
    topic.send(device_payload("10:30", "a"), device_payload("11:00:04.999", "b"))
    job.catch_up()
    assert (job.table.partitions(), job.table.catalog.partitions()) == ([], [])
    assert job.sink.state().open_partitions == [
        hour_partition("10"),
        hour_partition("11"),
    ]

    topic.send(device_payload("11:00:05", "c"), device_payload("10:59:59.999", "d"))
    job.catch_up()
    assert (
        job.table.marked() == job.table.catalog.partitions() == [hour_partition("10")]
    )
    assert ids(work.spark.read.parquet(job.table.path)) == ["a", "d"]
    assert ids(job.sink.open_rows()) == ["b", "c"]
    assert len(data_files(job.table.path)) == 1

    assert job.drain() == [hour_partition("11")]
    files_after_drain = data_files(job.table.path)
    assert job.drain() == []
    assert (
        data_files(job.table.path) == files_after_drain and len(files_after_drain) == 2
    )
    assert not list(to_local_path(job.table.scratch.root).iterdir())


def test_output_is_independent_of_message_order_and_batch_boundaries(
    work, topic, data_dir
):
    payloads = [
        payload for (payload,) in select(data_dir, "SELECT payload FROM device_topic")
    ]
    random.Random(5).shuffle(payloads)
    for start in range(3):
        topic.send(*payloads[start::3])
    job = make_hourly_job(work, topic, max_batch_bytes=1)
    reports = []
    job.flow.observers.append(reports.append)
    job.catch_up()

    expected_sql = (
        "SELECT deviceId, name, ctime, logday, h FROM device_events WHERE is_closed"
    )
    assert len(reports) == 3
    assert_same_rows(job.table.read(job.table.marked()), select(data_dir, expected_sql))
    assert len(data_files(job.table.path)) == len(job.table.marked())


def test_late_rows_republish_only_affected_partition(work, topic):
    job = make_hourly_job(work, topic)
    topic.send(
        device_payload("09:10", "a"),
        device_payload("10:10", "b"),
        device_payload("12:00", "c"),
    )
    job.catch_up()
    files_before = set(data_files(job.table.path))

    topic.send(device_payload("09:20", "late"))
    job.catch_up()
    files_after = set(data_files(job.table.path))
    [unchanged], [rewritten] = files_before & files_after, files_after - files_before
    assert unchanged.startswith(hour_partition("10")) and rewritten.startswith(
        hour_partition("09")
    )
    assert ids(job.table.catalog.read()) == ["a", "b", "late"]
    assert job.sink.state().watermark == epoch_millis("11:59:55") // 1000
    data_file = to_local_path(job.table.path) / rewritten
    assert (
        data_file.with_name("_SUCCESS").stat().st_mtime_ns
        >= data_file.stat().st_mtime_ns
    )


def test_files_from_previous_run_are_retired_not_deleted(work, topic, monkeypatch):
    job = make_hourly_job(work, topic)
    topic.send(device_payload("09:10", "a"), device_payload("12:00", "b"))
    job.catch_up()
    [old_file] = data_files(job.table.path)

    simulate_process_restart(monkeypatch)
    for device_id in ("c", "d"):
        topic.send(device_payload("09:20", device_id))
        DeviceHourlyIngest(work.spark, job.settings).catch_up()
    assert ids(job.table.read()) == ["a", "c", "d"]
    assert [
        name.partition("/")[2] for name in data_files(f"{job.table.path}/_retired")
    ] == [old_file]


def test_commit_moves_full_size_files_and_rewrites_only_small_files(work, topic):
    job = make_hourly_job(work, topic, target_file_bytes=40_000)
    rng = random.Random(1)
    topic.send(*(device_payload("10:10", rng.randbytes(40).hex()) for _ in range(1500)))
    job.catch_up()
    staged_files = {
        path.name for path in to_local_path(job.table.scratch.root).rglob("*.parquet")
    }
    for payloads in (
        [device_payload("10:20")],
        [device_payload("10:30"), device_payload("12:00")],
        [device_payload("10:40")],
    ):
        topic.send(*payloads)
        job.catch_up()

    published_files = {name.rpartition("/")[2] for name in data_files(job.table.path)}
    assert (
        len(staged_files) > 2
        and staged_files < published_files
        and len(published_files - staged_files) == 1
    )
    assert job.table.read().count() == 1503


@pytest.mark.parametrize("versioned", [False, True])
def test_rows_are_written_exactly_once_across_crashes(work, topic, versioned):
    paths = {
        "bucket_path": work.claim("buckets"),
        "summary_path": work.claim("summary"),
    }
    settings = device_settings(work, topic.path, versioned=versioned, **paths)
    topic.send(
        device_payload("08:10", "a"),
        device_payload("09:10", "b"),
        device_payload("09:20", "c", "other"),
    )
    DeviceHourlyIngest(work.spark, settings).catch_up()

    topic.send(
        device_payload("08:20", "d"),
        device_payload("10:10", "e"),
        device_payload("11:10", "f"),
        "{}",
    )
    assert (
        crash_at_every_step(lambda: DeviceHourlyIngest(work.spark, settings).catch_up())
        > 5
    )

    job = DeviceHourlyIngest(work.spark, settings)
    assert job.table.marked() == [
        hour_partition("08"),
        hour_partition("09"),
        hour_partition("10"),
    ]
    assert ids(job.table.catalog.read()) == list("abcde")
    assert ids(job.sink.open_rows()) == ["f"]
    assert ids(job.buckets.read().select("deviceId")) == list("abcdef")
    assert to_row_tuples(job.quarantine.read().select("payload", "reason")) == [
        ("{}", "no_time")
    ]
    assert_same_rows(
        job.rollup.summary.read(), [("ping", 4, 4, 3, DAY), ("other", 1, 1, 1, DAY)]
    )


def test_malformed_message_fails_job_before_any_write(work, topic):
    job = make_hourly_job(work, topic)
    # The truncated payload is synthetic test data.
    topic.send(
        device_payload("09:10", "a"),
        '{"deviceId":',
        None,
        device_payload("12:00", "b"),
        partition=4,
    )
    with pytest.raises(MalformedMessageError, match="topic partition 4, offset 1"):
        job.catch_up()
    assert not list(to_local_path(work.root).rglob("*.parquet"))

    job = DeviceHourlyIngest(
        work.spark, replace(job.settings, on_bad_message="quarantine")
    )
    job.catch_up()
    assert ids(job.sink.landed_rows()) == ["a", "b"]
    rejected_df = job.quarantine.read().select("topic_offset", "payload", "reason")
    assert_same_rows(
        rejected_df, [(1, '{"deviceId":', "not_object"), (2, None, "empty")]
    )


def test_deduplicates_across_batches_and_restarts(work, topic):
    settings = ad_settings(work, topic.path, event_id="uuid")
    event = ad_payload("10:00", "a")
    corrected_event = ad_payload("10:00", "a", None)
    null_id_event = ad_payload("10:00", None)
    for payloads in (
        [event, event, null_id_event],
        [ad_payload("10:00", "a", unknown=1), null_id_event],
        [ad_payload("10:05", "closer")],
        [event, corrected_event, null_id_event],
    ):
        topic.send(*payloads)
        job = AdLogIngest(work.spark, settings)
        job.catch_up()
    stored_df = job.table.catalog.read().select("uuid", "ad_type")
    assert_same_rows(stored_df, [("a", 7), ("a", None), *[(None, 7)] * 3])


def test_commit_delay_keeps_partitions_open_longer(work, topic):
    job = make_hourly_job(work, topic, commit_delay_seconds=3 * 3600)
    topic.send(
        device_payload("09:10"), device_payload("10:10"), device_payload("12:00:05")
    )
    job.catch_up()
    assert job.table.marked() == [hour_partition("09")]


def test_slowest_topic_partition_blocks_commits_until_idle(work, topic):
    job = make_hourly_job(work, topic, follow_slowest=True, idle_seconds=600)
    topic.send(
        device_payload("08:10"), device_payload("09:10"), partition=0, arrival="12:00"
    )
    topic.send(
        device_payload("10:10"),
        device_payload("11:10"),
        partition=1,
        arrival="12:09:59",
    )
    job.catch_up()
    assert job.table.marked() == [hour_partition("08")]

    topic.send(device_payload("11:11"), partition=1, arrival="12:10")
    job.catch_up()
    assert job.table.marked() == [
        hour_partition("08"),
        hour_partition("09"),
        hour_partition("10"),
    ]

    topic.send(device_payload("09:11"), partition=0, arrival="12:11")
    job.catch_up()
    assert job.sink.state().watermark == epoch_millis("11:10:55") // 1000
    assert job.sink.state().republished == [hour_partition("09")]


def test_committed_partitions_are_reregistered_after_catalog_table_is_dropped(
    work, topic
):
    job = make_hourly_job(work, topic)
    topic.send(device_payload("09:10", "committed"), device_payload("12:00", "open"))
    job.catch_up()
    work.spark.sql(f"DROP TABLE {job.settings.table}")
    assert ids(DeviceHourlyIngest(work.spark, job.settings).table.catalog.read()) == [
        "committed"
    ]


def test_rejects_table_with_mismatched_schema(work, topic):
    settings = device_settings(work, topic.path)
    mismatched_df = create_local_df(
        work.spark, [(1, DAY, "10")], "deviceId int, logday string, h string"
    )
    mismatched_df.write.partitionBy("logday", "h").parquet(settings.path)
    with pytest.raises(TableMismatchError, match="deviceId"):
        DeviceHourlyIngest(work.spark, settings)

    ad_job_settings = AdLogIngest(work.spark, ad_settings(work, topic.path)).settings
    with pytest.raises(TableMismatchError, match="columns"):
        DeviceHourlyIngest(
            work.spark,
            replace(settings, table=ad_job_settings.table, path=ad_job_settings.path),
        )


def test_versioned_table_snapshot_remains_readable_after_republish(work, topic):
    job = make_hourly_job(work, topic, versioned=True)
    topic.send(device_payload("09:10", "a"), device_payload("12:00", "b"))
    job.catch_up()
    snapshot_df = job.table.read()
    versions = job.table.current_versions()
    files_before = set(data_files(job.table.path))

    topic.send(device_payload("09:20", "late"))
    job.catch_up()
    assert job.table.current_versions() == versions and files_before < set(
        data_files(job.table.path)
    )
    assert maintenance.compact(job.table) == [hour_partition("09")]
    assert ids(snapshot_df) == ["a"]
    assert job.table.retire_versions(keep=2) == []
    assert (
        len(job.table.retire_versions(keep=1)) == len(data_files(job.table.path)) == 1
    )
    assert ids(job.table.catalog.read()) == ["a", "late"]


def test_running_job_commits_new_messages_and_exposes_source_to_sql(work, topic):
    job = make_hourly_job(work, topic, trigger_seconds=1, source_table=work.name)
    ingest_query = job.start()
    count_sql = (
        f"SELECT count(*) FROM {work.name} GROUP BY window(event_time, '1 hour')"
    )
    writer = (
        work.spark.sql(count_sql)
        .writeStream.format("memory")
        .queryName(f"{work.name}_closed")
    )
    count_query = writer.start(checkpointLocation=work.claim("windows"))
    try:
        topic.send(
            device_payload("09:10", "a"),
            device_payload("09:20", "b"),
            device_payload("12:00", "c"),
        )
        ingest_query.processAllAvailable()
        count_query.processAllAvailable()
    finally:
        ingest_query.stop()
        count_query.stop()
    assert ids(job.table.catalog.read()) == ["a", "b"]
    assert to_row_tuples(work.spark.table(f"{work.name}_closed")) == [(2,)]


def test_interrupted_backlog_drain_resumes_from_next_batch(work, topic):
    topic.send(*(device_payload(f"0{h}:10") for h in range(1, 6)))
    topic.send(device_payload("00:30"), None, device_payload("01:20"), partition=1)
    job = make_hourly_job(work, topic)
    job.flow.observers.append(lambda report: 1 / (report.batch_id - 2))
    with pytest.raises(ZeroDivisionError):
        drain_backlog(job, job.source.snapshot(work.spark), limit=2)

    job = DeviceHourlyIngest(work.spark, job.settings)
    batch_ids = []
    job.flow.observers.append(lambda report: batch_ids.append(report.batch_id))
    reports_df = drain_backlog(job, job.source.snapshot(work.spark), limit=2)
    assert batch_ids == [2, 3]
    assert_same_rows(
        reports_df.drop("watermark"),
        [(1, 4, 3, 2, 0), (2, 3, 3, 2, 1), (3, 1, 1, 1, 0)],
    )
    assert job.sink.landed_rows().count() == 7


def test_declared_ingest_applies_schema_and_select_list(work, topic):
    settings = DeclaredSettings(
        source=topic.path,
        fields="user string, clicks int, at bigint",
        time_field="at",
        period="day",
        select="upper(user) AS user, clicks * 2 AS doubled, topic_offset AS position",
        **table_options(work, "clicks"),
    )
    topic.send("{}", f'{{"user":"ann","clicks":4,"at":{epoch_millis("10:00")}}}')
    job = DeclaredIngest(work.spark, settings)
    job.catch_up()
    job.drain()
    assert to_row_tuples(job.table.catalog.read()) == [("ANN", 8, 1, DAY)]
    with pytest.raises(SettingsError, match="event_time"):
        DeclaredIngest(work.spark, replace(settings, select="at AS event_time"))


@pytest.mark.parametrize("with_select", [False, True])
def test_preserves_fields_that_collide_with_internal_columns(work, topic, with_select):
    string_fields = [
        "payload",
        "problem",
        "msg_key",
        "Arrived_At",
        "reason",
        "_task",
        "_typed",
    ]
    event = {name: f"own {name}" for name in string_fields} | {
        "event_time": epoch_millis("10:00"),
        "topic_offset": 7,
    }
    fields = [
        f"{name} {'string' if name in string_fields else 'bigint'}" for name in event
    ]
    settings = DeclaredSettings(
        source=topic.path,
        fields=", ".join(fields if with_select else fields[:-1]),
        time_field="event_time",
        on_bad_message="repair" if with_select else "quarantine",
        **{"select": ", ".join(event)} if with_select else {"added_fields": fields[-1]},
        **table_options(work, "clashing"),
    )
    topic.send(json.dumps(event), '{"payload":"untimed"}')
    job = DeclaredIngest(work.spark, settings)
    job.catch_up()
    job.drain()
    assert to_row_tuples(job.table.catalog.read()) == [(*event.values(), DAY, "10")]
    rejected_df = job.quarantine.read().select("topic_offset", "payload", "reason")
    assert to_row_tuples(rejected_df) == [(1, '{"payload":"untimed"}', "no_time")]


def test_rejects_field_that_collides_with_partition_key(work, topic):
    with pytest.raises(SettingsError, match="another name for its column h"):
        make_hourly_job(work, topic, added_fields="H string")


def test_unread_topic_partition_blocks_commits(work, topic):
    job = make_hourly_job(
        work, topic, follow_slowest=True, idle_seconds=600, max_batch_bytes=1
    )
    committed_counts = []
    job.flow.observers.append(
        lambda report: committed_counts.append(len(job.table.marked()))
    )
    topic.send(
        *(device_payload(f"{h:02d}:10") for h in range(8, 13)),
        partition=0,
        arrival="12:10",
    )
    topic.send(device_payload("09:10"), partition=1, arrival="09:10")
    topic.send(device_payload("10:10"), partition=1, arrival="12:10")
    job.catch_up()
    assert committed_counts == [0, 1, 2]


@pytest.mark.parametrize("versioned", [False, True])
@pytest.mark.parametrize("n_rows", [1, 1500])
def test_republish_is_atomic_for_readers(work, topic, versioned, n_rows):
    job = make_hourly_job(work, topic, versioned=versioned, target_file_bytes=40_000)
    rng = random.Random(1)
    topic.send(
        *(device_payload("09:10", rng.randbytes(40).hex()) for _ in range(n_rows)),
        device_payload("12:00"),
    )
    job.catch_up()
    full_size_files = {
        name for name, size in data_files(job.table.path).items() if size > 20_000
    }
    for n_before in (n_rows, n_rows + 1):
        topic.send(device_payload("09:20", "late"))
        with after_every_step(lambda: job.table.catalog.read().count()) as counts:
            job.catch_up()
        assert counts == sorted(counts) and set(counts) == {n_before, n_before + 1}
    assert full_size_files <= set(data_files(job.table.path))


def test_duplicate_of_stored_event_does_not_trigger_republish(work, topic):
    job = AdLogIngest(work.spark, ad_settings(work, topic.path, event_id="uuid"))
    topic.send(
        ad_payload("10:00", "a"),
        ad_payload("10:01", "b"),
        ad_payload("10:02", "c"),
        ad_payload("10:05", "closer"),
    )
    job.catch_up()
    topic.send(ad_payload("10:00", "a"), ad_payload("10:01", "late"))
    with reads_of(job.table.path) as partitions:
        job.catch_up()
    assert partitions == {
        f"{hour_partition('10')}/m=00",
        f"{hour_partition('10')}/m=01",
    }
    assert job.sink.state().republished == [f"{hour_partition('10')}/m=01"]
    assert ids(job.table.catalog.read()) == ["a", "b", "c", "late"]


def test_summary_refresh_reads_only_partition_with_late_row(work, topic):
    job = make_hourly_job(work, topic, summary_path=work.claim("summary"))
    topic.send(
        device_payload("08:10", "a"),
        device_payload("09:10", "b"),
        device_payload("10:10", "c"),
        device_payload("12:00"),
    )
    job.catch_up()
    topic.send(device_payload("09:20", "a"))
    with reads_of(job.table.path) as partitions:
        job.catch_up()
    assert partitions == {hour_partition("09")}
    assert to_row_tuples(job.rollup.summary.read()) == [("ping", 4, 3, 3, DAY)]

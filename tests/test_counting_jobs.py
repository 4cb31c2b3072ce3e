"""Tests for counter, summary and keyed-table jobs across multiple batches and crash recovery."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows, to_row_tuples
from tests.disk import crash_at_every_step, reads_of
from tests.logs import DAY, ad_payload, device_payload, epoch_millis
from tidegate.execution import create_local_df
from tidegate.jobs.counters import AdCounts, DecodeQuality
from tidegate.jobs.dead_letters import DeadLetters
from tidegate.jobs.generated import GeneratedIngest, GeneratedSettings
from tidegate.jobs.monitoring import record_metrics
from tidegate.jobs.settings import TopicSettings
from tidegate.jobs.table_ingest import AdLogIngest, DeviceHourlyIngest
from tidegate.jobs.upsert import DeviceUpsert, UpsertSettings
from tidegate.plans.common import ad_settings, device_settings, job_paths
from tidegate.streaming.flow import StreamPipeline
from tidegate.streaming.hot_keys import HotKeySink
from tidegate.streaming.metrics import read_metrics


def run_two_batches(work, topic, job_class, settings, first_batch, second_batch):
    """Run a job over two batches, injecting a crash at every step of the second batch."""
    topic.send(*first_batch)
    job_class(work.spark, settings).catch_up()
    topic.send(*second_batch)
    assert crash_at_every_step(lambda: job_class(work.spark, settings).catch_up()) > 1
    return job_class(work.spark, settings)


@pytest.fixture
def settings(work, topic) -> TopicSettings:
    return TopicSettings(source=topic.path, **job_paths(work, "out"))


def test_ad_counts_include_late_rows_and_count_distinct_ids(work, topic, settings):
    first_batch = [
        ad_payload("10:00:01", "a"),
        ad_payload("10:00:02", "a"),
        ad_payload("23:00", "z", None),
    ]
    second_batch = [
        ad_payload("10:00:03", "a"),
        ad_payload("10:00:04", "b"),
        ad_payload("10:00:05", None),
        "{}",
    ]
    job = run_two_batches(work, topic, AdCounts, settings, first_batch, second_batch)
    assert_same_rows(
        job.read(),
        [
            (epoch_millis("10:00") * 1000, 7, 5, 2),
            (epoch_millis("23:00") * 1000, None, 1, 1),
        ],
    )


def test_decode_quality_accumulates_across_batches(work, topic, settings):
    job = run_two_batches(
        work, topic, DecodeQuality, settings, [ad_payload("10:00"), None], ["[]", "{}"]
    )
    assert to_row_tuples(job.read()) == [
        (epoch_millis("12:00") * 1000, 4, 2, 1, 1, 0.5)
    ]


def test_dead_letters_are_quarantined_and_repaired_exactly_once(work, topic, settings):
    string_timestamp_payload = f'{{"uuid":"q","timestamp":"{epoch_millis("10:00")}"}}'
    job = run_two_batches(
        work,
        topic,
        DeadLetters,
        settings,
        [ad_payload("10:00"), "[]"],
        [string_timestamp_payload],
    )
    quarantined_df = job.quarantine.read().select("topic_offset", "reason")
    assert_same_rows(quarantined_df, [(1, "not_object"), (2, "wrong_type")])

    repair_settings = ad_settings(work, job.quarantine.path, on_bad_message="repair")
    repair_job = AdLogIngest(work.spark, repair_settings)
    for _ in range(2):
        repair_job.catch_up()
        repair_job.drain()
    assert to_row_tuples(repair_job.table.read().select("uuid", "m")) == [("q", "00")]
    assert to_row_tuples(
        repair_job.quarantine.read().select("topic_offset", "payload")
    ) == [(1, "[]")]


def test_upsert_removes_key_from_its_previous_partition(work, topic):
    settings = UpsertSettings(
        source=topic.path, table=work.name, **job_paths(work, "out")
    )
    first_batch = [
        device_payload("2024-10-26 10:00", "a"),
        device_payload("10:00", "b"),
    ]
    second_batch = [device_payload("09:00", "a"), device_payload("09:00", "b")]
    table = run_two_batches(
        work, topic, DeviceUpsert, settings, first_batch, second_batch
    ).latest.table
    expected = [
        ("a", "ping", epoch_millis("09:00"), DAY),
        ("b", "ping", epoch_millis("10:00"), DAY),
    ]
    assert_same_rows(table.catalog.read(), expected)
    assert table.partitions() == [f"logday={DAY}"]


def test_hot_keys_are_detected_with_a_fixed_number_of_counters(work):
    rng = random.Random(4)
    batches = [[f"rare{rng.randrange(900)}" for _ in range(1000)] for _ in range(4)]
    batches[0] += ["early"] * 500
    for batch in batches:
        batch += ["steady"] * 125

    pipeline = StreamPipeline(
        open_stream=None, checkpoint=work.claim("progress"), trigger_seconds=1
    )
    sink = HotKeySink(work.spark, pipeline.state_folder("keys"), n_counters=49)
    pipeline.route(sink)
    for batch_id in (0, 1, 1, 2, 3):
        pipeline.process(
            create_local_df(work.spark, zip(batches[batch_id]), "key string"), batch_id
        )

    true_counts = Counter(key for batch in batches for key in batch)
    assert sink.read(min_share=0).count() <= 49
    hot_keys = to_row_tuples(sink.read(min_share=0.1))
    assert {key for key, _, _ in hot_keys} == {"early", "steady"}
    assert all(
        0 <= true_counts[key] - n <= total / 50 and total == 5000
        for key, n, total in hot_keys
    )


def test_generated_sequence_resumes_after_crash(work):
    def make_job(name: str, **options) -> GeneratedIngest:
        names = {"source": f"{work.name}_source", "table": f"{work.name}_{name}"}
        settings = GeneratedSettings(
            n_events=6, path=f"{work.root}/{name}", **names, **options
        )
        return GeneratedIngest(work.spark, settings)

    interrupted_job = make_job("all")
    interrupted_job.flow.observers.append(lambda report: 1 / (report.batch_id - 1))
    with pytest.raises(ZeroDivisionError):
        interrupted_job.catch_up()
    resumed_job = make_job("all")
    keyed_job = make_job("latest", keyed=True)
    resumed_job.catch_up()
    keyed_job.catch_up()

    events = sorted(to_row_tuples(resumed_job.table.catalog.read()))
    assert [event[0] for event in events] == list(range(6))
    latest_by_key = {event[1]: event[1:5] for event in events}
    assert_same_rows(keyed_job.table.catalog.read(), list(latest_by_key.values()))


@pytest.mark.parametrize("n_cores", [(1, 3), (3, 1)])
def test_generated_sequence_is_complete_after_restart_with_different_core_count(
    work, monkeypatch, n_cores
):
    monkeypatch.setattr("tidegate.sources.generated._BATCH_EVENTS_PER_CORE", 2)
    names = {"source": f"{work.name}_source", "table": work.name}
    settings = GeneratedSettings(n_events=14, **names, **job_paths(work, "out"))

    monkeypatch.setattr("tidegate.sources.generated.cores", lambda spark: n_cores[0])
    interrupted_job = GeneratedIngest(work.spark, settings)
    interrupted_job.flow.observers.insert(0, lambda report: 1 / (report.batch_id - 1))
    with pytest.raises(ZeroDivisionError):
        interrupted_job.catch_up()

    monkeypatch.setattr("tidegate.sources.generated.cores", lambda spark: n_cores[1])
    resumed_job = GeneratedIngest(work.spark, settings)
    resumed_job.catch_up()
    assert sorted(
        row.seq for row in resumed_job.table.catalog.read().collect()
    ) == list(range(14))


def test_late_ad_event_reads_seen_ids_only_from_its_minute_partition(
    work, topic, settings
):
    job = AdCounts(work.spark, settings)
    topic.send(
        ad_payload("10:00", "a"), ad_payload("10:01", "b"), ad_payload("10:02", "c")
    )
    job.catch_up()
    topic.send(ad_payload("10:01", "b"))
    with reads_of(f"{settings.path}/_seen") as partitions_read:
        job.catch_up()
    assert partitions_read == {f"logday={DAY}/h=10/m=01"}


def test_backlog_without_watermark_progress_is_flagged_as_stalled(work, topic):
    job = DeviceHourlyIngest(
        work.spark, device_settings(work, topic.path, max_batch_bytes=1)
    )
    metrics_dir = work.claim("metrics")
    record_metrics(job, metrics_dir)
    for payloads in (
        [device_payload("09:10"), device_payload("11:10")],
        [None],
        [None] * 7,
    ):
        topic.send(*payloads)
    job.catch_up()
    metrics_df = read_metrics(work.spark, metrics_dir).select(
        "n_messages",
        "n_rejected",
        "backlog_messages",
        "n_partitions_committed",
        "is_stalled",
    )
    assert_same_rows(
        metrics_df, [(2, 0, 8, 1, False), (1, 1, 7, 0, True), (7, 7, 0, 0, False)]
    )


def test_long_running_batch_is_flagged_as_stalled(work, topic):
    job = DeviceHourlyIngest(work.spark, device_settings(work, topic.path))
    metrics_dir = work.claim("m")

    def collect_metrics() -> list[tuple]:
        return to_row_tuples(
            read_metrics(work.spark, metrics_dir).select("n_messages", "is_stalled")
        )

    in_progress_metrics = []
    job.flow.observers.append(
        lambda report: in_progress_metrics.extend(collect_metrics())
    )
    record_metrics(job, metrics_dir, stall_seconds=0.001)
    topic.send(device_payload("09:10"))
    job.catch_up()
    assert in_progress_metrics == [(None, True)] and collect_metrics() == [(1, True)]

"""Tests for ingesting raw records into content-based buckets and text archives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_row_tuples
from tests.disk import crash_at_every_step, data_files, to_local_path
from tests.logs import record
from tests.odd_data import EDGE_CASE_NAMES
from tidegate.jobs.archive import ArchiveSettings, TextArchive, write_segments
from tidegate.jobs.bucket_ingest import BucketIngest
from tidegate.plans.common import bucket_settings, job_paths


def test_each_name_maps_to_unique_directory_under_output_path(work, stream):
    job = BucketIngest(work.spark, bucket_settings(work, stream.path))
    for device_id in ("a", "b"):
        stream.send(
            *(record(name, device_id) for name in EDGE_CASE_NAMES), shard=device_id
        )
    job.catch_up()

    bucket_dirs = [path.rpartition("/")[0] for path in data_files(job.buckets.path)]
    assert len(bucket_dirs) == len(set(bucket_dirs)) == len(EDGE_CASE_NAMES)
    assert all(
        bucket_dir.startswith("name=") and "/" not in bucket_dir
        for bucket_dir in bucket_dirs
    )
    assert {"name=ping", "name=007", "name=a%2Fb"} <= set(bucket_dirs)
    stored_rows = to_row_tuples(job.buckets.read())
    assert {bucket for bucket, _, _ in stored_rows} == set(bucket_dirs)
    expected = [(device_id, name) for device_id in "ab" for name in EDGE_CASE_NAMES]
    assert_same_rows([row[1:] for row in stored_rows], expected)


def test_reports_malformed_records_and_missing_names(work, stream, caplog):
    job = BucketIngest(work.spark, bucket_settings(work, stream.path))
    reports = []
    job.flow.observers.append(reports.append)
    # The malformed payloads are synthetic.
    stream.send(record("ping"), record(None), b"", b"{oops")
    job.catch_up()
    assert [report.problems for report in reports] == [
        {"no_name": 1, "empty": 1, "not_object": 1}
    ]
    assert "not_object" in caplog.text
    sentinel = ("name=error", "error", "error")
    assert_same_rows(
        job.buckets.read(), [("name=ping", "d1", "ping"), sentinel, sentinel]
    )


def test_prevents_path_traversal_in_bucket_rules(work, stream):
    settings = bucket_settings(work, stream.path)
    with pytest.raises(ValueError, match="cannot be the key"):
        BucketIngest(work.spark, settings, {"../up": F.col("name")})

    stream.send(record("../../up", None))
    job = BucketIngest(
        work.spark, settings, {"kind": F.col("name"), "id": F.col("deviceId")}
    )
    job.catch_up()
    assert (
        job.buckets.read().first().bucket
        == "kind=..%2F..%2Fup/id=__HIVE_DEFAULT_PARTITION__"
    )


def test_checkpoint_overrides_start_position(work, stream):
    paths = {"path": work.claim("out"), "checkpoint": work.claim("progress")}
    stream.send(record("backlog"))
    for position, name in (
        ("LATEST", "first"),
        ("LATEST", "second"),
        ("TRIM_HORIZON", "unread"),
    ):
        settings = bucket_settings(work, stream.path, start_position=position, **paths)
        job = BucketIngest(work.spark, settings)
        job.catch_up()
        stream.send(record(name))
    assert_same_rows(job.buckets.read().select("name"), [("first",), ("second",)])


def test_compaction_recovers_from_crashes_and_ingestion_resumes(work, stream):
    job = BucketIngest(work.spark, bucket_settings(work, stream.path))
    for names in (["a", "b/c", "once"], ["a", "b/c"]):
        stream.send(*map(record, names))
        job.catch_up()
    files_before = set(data_files(job.buckets.path))

    assert (
        crash_at_every_step(lambda: BucketIngest(work.spark, job.settings).compact())
        > 2
    )
    files_after = set(data_files(job.buckets.path))
    assert len(files_after) == 3 and [
        path.split("/")[0] for path in files_before & files_after
    ] == ["name=once"]

    stream.send(record("a"))
    job.catch_up()
    counts_df = job.buckets.read().groupBy("name").count()
    assert_same_rows(counts_df, [("a", 3), ("b/c", 2), ("once", 1)])


def test_archive_writes_records_exactly_once_within_file_size_limit(work, stream):
    settings = ArchiveSettings(
        source=stream.path, max_file_bytes=200, **job_paths(work, "text")
    )
    lines = [f"\N{BYTE ORDER MARK} line {n} " + "é" * n for n in range(30)]
    stream.send(*(line.encode() for line in lines))
    assert crash_at_every_step(lambda: TextArchive(work.spark, settings).catch_up()) > 1

    file_sizes = data_files(settings.path).values()
    assert len(file_sizes) > 5 and max(file_sizes) <= 200
    assert_same_rows(
        TextArchive(work.spark, settings).archive.read(), [(line,) for line in lines]
    )


def test_writes_one_file_per_segment_in_sequence_order(work, stream):
    arrival_times = [
        "10:00",
        "10:04",
        "09:00",
        "09:04",
        "09:09",
        "09:13",
        "09:17",
        "09:21",
        "09:24",
    ]
    for n, arrival in enumerate(arrival_times):
        stream.send(str(n).encode(), arrival=arrival)
    path = work.claim("segments")
    write_segments(work.spark.read.parquet(stream.path), path)
    file_contents = [
        (to_local_path(path) / name).read_text() for name in sorted(data_files(path))
    ]
    assert file_contents == ["0\n1\n2\n3\n", "4\n5\n6\n7\n", "8\n"]


def test_compaction_with_small_commits_produces_one_file_per_bucket(work, stream):
    job = BucketIngest(
        work.spark, bucket_settings(work, stream.path, max_batch_bytes=1)
    )
    for _ in range(3):
        stream.send(record("a"), record("b"))
    job.catch_up()
    assert job.buckets.compact(files_per_commit=2) == ["name=a", "name=b"]
    assert len(data_files(job.buckets.path)) == 2 and job.buckets.read().count() == 6

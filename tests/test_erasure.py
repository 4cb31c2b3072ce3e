"""Tests that erasure removes matching rows from every file and leaves files without matches untouched."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.disk import crash_at_every_step, data_files, to_local_path
from tests.logs import DAY, hour_partition, record
from tidegate import execution
from tidegate.execution import create_local_df
from tidegate.functions.time_layout import HOURLY
from tidegate.jobs.bucket_ingest import BucketIngest
from tidegate.jobs.erasure import erase_from_buckets, erase_from_table
from tidegate.plans.common import bucket_settings
from tidegate.sources.formats import DEVICE_EVENT
from tidegate.storage.table import PartitionedTable
from tidegate.storage.versioned import VersionedTable

IDS_TO_ERASE = ("gone", "")


@pytest.fixture(params=["short list", "long list"])
def ids(request, spark, monkeypatch):
    if request.param == "long list":
        monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
    return create_local_df(
        spark,
        [(device_id,) for device_id in (*IDS_TO_ERASE, *IDS_TO_ERASE, None, "unseen")],
        "id string",
    )


def declare(work, table_class=PartitionedTable):
    path = work.claim("table")
    return table_class.declare(
        work.spark, work.name, path, DEVICE_EVENT.fields, HOURLY.keys
    )


def read_stored_device_ids(path: str) -> set[str | None]:
    """Return the device IDs in all Parquet files under a directory, including hidden files."""
    files = (
        pq.ParquetFile(file_path)
        for file_path in to_local_path(path).rglob("*.parquet")
    )
    return {
        device_id for file in files for device_id in file.read()["deviceId"].to_pylist()
    }


@pytest.mark.parametrize("kind", [PartitionedTable, VersionedTable])
def test_table_erasure_removes_only_matching_rows_despite_crashes(work, ids, kind):
    table = declare(work, kind)
    first_batch = {
        "08": ["gone", ""],
        "09": ["gone", "Gone", None, None],
        "10": ["a"],
        "11": ["a", ""],
    }
    written_rows = []
    for batch in (first_batch, {"09": ["b"]}):
        rows = [
            (device_id, "ping", 1, DAY, hour)
            for hour, device_ids in batch.items()
            for device_id in device_ids
        ]
        table.append(create_local_df(work.spark, rows, table.schema))
        written_rows += rows
    table.mark([hour_partition("11")])
    files_before = data_files(table.path)

    assert crash_at_every_step(lambda: erase_from_table(table, "deviceId", ids)) > 2
    assert_same_rows(
        table.catalog.read(),
        [row for row in written_rows if row[0] not in IDS_TO_ERASE],
    )
    assert read_stored_device_ids(table.path) == {"Gone", None, "a", "b"}
    assert table.marked() == [hour_partition("11")]
    files_after = data_files(table.path)
    unchanged_file_hours = sorted(
        path.split("/")[1] for path in files_before.keys() & files_after
    )
    assert unchanged_file_hours == (
        ["h=10"] if table.is_versioned else ["h=09", "h=10"]
    )
    assert (
        erase_from_table(table, "deviceId", ids) == ([], 0)
        and data_files(table.path) == files_after
    )


def test_bucket_erasure_removes_only_matching_records_and_ingestion_continues(
    work, stream, ids
):
    job, written_rows = BucketIngest(work.spark, bucket_settings(work, stream.path)), []
    first_batch = {
        "only": ["gone"],
        "a/b %": ["gone", None, "a"],
        "clean": ["a"],
        "": ["", "b"],
    }
    for batch in (first_batch, {"a/b %": ["b"]}):
        records = [
            (device_id, name)
            for name, device_ids in batch.items()
            for device_id in device_ids
        ]
        stream.send(*(record(name, device_id) for device_id, name in records))
        job.catch_up()
        written_rows += records
    buckets = job.buckets
    files_before = data_files(job.buckets.path)

    assert (
        crash_at_every_step(lambda: erase_from_buckets(buckets, "deviceId", ids, 2)) > 2
    )
    files_after = data_files(buckets.path)
    assert len(files_before.keys() & files_after) == 2 and read_stored_device_ids(
        buckets.path
    ) == {None, "a", "b"}
    assert erase_from_buckets(buckets, "deviceId", ids) == ([], 0)
    assert data_files(buckets.path) == files_after

    stream.send(record("only", "new"))
    job.catch_up()
    remaining_rows = [row for row in written_rows if row[0] not in IDS_TO_ERASE]
    assert_same_rows(buckets.read().drop("bucket"), [*remaining_rows, ("new", "only")])


def test_externally_written_file_is_retired_and_reported(work, ids):
    table = declare(work)
    assert erase_from_table(table, "deviceId", ids) == ([], 0)

    partition_dir = to_local_path(table.path) / hour_partition("09")
    partition_dir.mkdir(parents=True)
    arrow_table = pa.table(
        {"deviceId": ["gone", "a"], "name": ["ping"] * 2, "ctime": [1, 2]}
    )
    pq.write_table(arrow_table, partition_dir / "old file 100%.parquet")
    file_size = sum(data_files(table.path).values())
    assert erase_from_table(table, "deviceId", ids) == (
        [hour_partition("09")],
        file_size,
    )
    assert_same_rows(table.read(), [("a", "ping", 2, DAY, "09")])

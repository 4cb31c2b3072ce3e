"""Tests that maintenance jobs touch only the necessary files, recover from crashes and are idempotent."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, to_row_tuples
from tests.disk import (
    simulate_process_restart,
    crash_at_every_step,
    data_files,
    to_local_path,
    reads_of,
)
from tests.logs import DAY, utc_time, hour_partition, epoch_millis
from tidegate.execution import create_local_df
from tidegate.functions.clock import event_time
from tidegate.functions.time_layout import HOURLY
from tidegate.operators import maintenance
from tidegate.operators.merge import KeyedTable
from tidegate.sources.formats import DEVICE_EVENT
from tidegate.storage.table import PartitionedTable
from tidegate.streaming.rollup import DailyRollup


@pytest.fixture
def table(work) -> PartitionedTable:
    path = work.claim("table")
    return PartitionedTable.declare(
        work.spark, work.name, path, DEVICE_EVENT.fields, HOURLY.keys
    )


def make_device_row(device_id, time_of_day, h=None, name="ping") -> tuple:
    return (
        device_id,
        name,
        time_of_day and epoch_millis(time_of_day),
        DAY,
        h or time_of_day[:2],
    )


def make_table_df(table, *rows):
    return create_local_df(table.spark, rows, table.schema)


def hours_with_original_files(table, files_before) -> list[str]:
    """Return the partition hours that still contain at least one file from `files_before`."""
    return sorted(
        {
            path.split("/")[1][2:]
            for path in data_files(table.path)
            if path in files_before
        }
    )


@pytest.mark.parametrize("is_own", [True, False])
def test_compaction(table, monkeypatch, is_own):
    first_batch = [
        make_device_row("a", "09:00"),
        make_device_row("b", "10:00"),
        make_device_row("c", "11:00"),
    ]
    second_batch = [make_device_row("a", "09:00")]
    for rows in (first_batch, second_batch, first_batch[:2]):
        table.append(make_table_df(table, *rows))
    table.mark([hour_partition("09")])
    files_before = data_files(table.path)
    if not is_own:
        simulate_process_restart(monkeypatch)

    assert crash_at_every_step(lambda: maintenance.compact(table)) > 2
    assert_same_rows(table.catalog.read(), first_batch + second_batch + first_batch[:2])
    assert len(data_files(table.path)) == 3 and hours_with_original_files(
        table, files_before
    ) == ["11"]
    assert len(data_files(f"{table.path}/_retired")) == (0 if is_own else 5)
    assert table.marked() == [hour_partition("09")]
    assert maintenance.compact(table) == []


@pytest.mark.parametrize("is_own", [True, False])
def test_compaction_skips_full_size_files(work, monkeypatch, is_own):
    table = PartitionedTable(
        work.spark, work.claim("t"), "v string", ["k"], target_bytes=40_000
    )
    initial_df = work.spark.range(1500).selectExpr(
        "sha2(string(id), 256) AS v", "'mixed' AS k"
    )
    table.append(initial_df)
    full_size_files = set(data_files(table.path))
    late_rows = [("late", "mixed"), ("late", "small")]
    for _ in range(3):
        table.append(make_table_df(table, *late_rows))
    if not is_own:
        simulate_process_restart(monkeypatch)

    crash_at_every_step(lambda: maintenance.compact(table, partitions_per_commit=1))
    assert len(full_size_files) > 1 and full_size_files < set(data_files(table.path))
    assert len(data_files(table.path)) == len(full_size_files) + 2
    assert_same_rows(table.read(), to_row_tuples(initial_df) + 3 * late_rows)


def test_daily_rollup_reads_marked_hours_and_refreshes_changed_days(work, table):
    rollup = DailyRollup(table, work.claim("summary"))
    previous_day_row = ("z", None, 0, "2024-10-26", "05")
    table.append(
        make_table_df(
            table,
            previous_day_row,
            make_device_row("a", "09:00"),
            make_device_row("unmarked", "10:00"),
        )
    )
    table.mark(["logday=2024-10-26/h=05", hour_partition("09")])
    assert rollup.refresh() == ["logday=2024-10-26", f"logday={DAY}"]
    assert rollup.refresh() == []

    table.append(make_table_df(table, make_device_row("a", "09:30")))
    assert rollup.refresh() == [f"logday={DAY}"]
    assert_same_rows(
        rollup.summary.read(), [(None, 1, 1, 1, "2024-10-26"), ("ping", 2, 1, 1, DAY)]
    )


def test_read_range_prunes_partitions_outside_range(table):
    in_range_rows = [
        make_device_row("a", "09:59"),
        make_device_row("misfiled", "23:00", h="10"),
    ]
    table.append(
        make_table_df(
            table,
            *in_range_rows,
            make_device_row("b", "11:00"),
            make_device_row("unpadded", "09:00", h="9"),
        )
    )
    for path in data_files(table.path):
        if not path.startswith((hour_partition("09"), hour_partition("10"))):
            (to_local_path(table.path) / path).write_text(
                "corrupted on purpose for this test"
            )
    assert_same_rows(
        maintenance.read_range(table, HOURLY, utc_time("09:00"), utc_time("11:00")),
        in_range_rows,
    )


@pytest.mark.parametrize("is_own", [True, False])
def test_drop_expired_partitions(table, monkeypatch, is_own):
    table.append(
        make_table_df(
            table,
            make_device_row("a", "09:00"),
            make_device_row("b", "10:00"),
            make_device_row("c", "09:00", h="9"),
        )
    )
    files_before = data_files(table.path)
    if not is_own:
        simulate_process_restart(monkeypatch)

    table.register([hour_partition("08")])
    (to_local_path(table.path) / hour_partition("08")).rmdir()
    assert maintenance.drop_expired_partitions(table, HOURLY, utc_time("10:00")) == [
        hour_partition("08"),
        hour_partition("09"),
    ]
    assert (
        table.partitions()
        == table.catalog.partitions()
        == [hour_partition("10"), hour_partition("9")]
    )
    assert hours_with_original_files(table, files_before) == ["10", "9"]
    assert len(data_files(f"{table.path}/_retired")) == (0 if is_own else 1)


def test_backfill(table):
    table.append(
        make_table_df(
            table,
            make_device_row("kept", "08:00"),
            make_device_row("wrong", "09:00"),
            make_device_row("gone", "10:00"),
        )
    )
    files_before = data_files(table.path)
    backfill_rows = [
        make_device_row("a", "09:10"),
        make_device_row("a", "09:10"),
        make_device_row("b", "11:59"),
    ]
    events_df = make_table_df(table, *backfill_rows, make_device_row("after", "12:00"))
    events_df = events_df.withColumn("event_time", event_time("ctime"))
    for _ in range(2):
        maintenance.backfill(
            table, HOURLY, events_df, utc_time("09:00"), utc_time("12:00")
        )
        assert_same_rows(
            table.catalog.read(), [make_device_row("kept", "08:00"), *backfill_rows]
        )
    assert (
        table.partitions()
        == table.catalog.partitions()
        == [hour_partition(h) for h in ("08", "09", "11")]
    )
    assert hours_with_original_files(table, files_before) == ["08"]


def test_relocate_misplaced_rows(work, table):
    correctly_partitioned_rows = [
        make_device_row("a", "08:00"),
        make_device_row("b", "09:00"),
        make_device_row("c", "10:00"),
    ]
    null_timestamp_row = make_device_row("untimed", None, h="10")
    table.append(
        make_table_df(
            table,
            *correctly_partitioned_rows,
            make_device_row("d", "09:30", h="9"),
            null_timestamp_row,
        )
    )
    files_before = data_files(table.path)
    quarantine_path = work.claim("quarantine")

    assert (
        crash_at_every_step(
            lambda: maintenance.relocate_misplaced_rows(
                table, HOURLY, "ctime", quarantine_path
            )
        )
        > 2
    )
    assert_same_rows(
        table.catalog.read(),
        [*correctly_partitioned_rows, make_device_row("d", "09:30")],
    )
    assert_same_rows(
        work.spark.read.parquet(quarantine_path), [(*null_timestamp_row, "no_time")]
    )
    assert hour_partition("9") not in table.partitions() + table.catalog.partitions()
    assert hours_with_original_files(table, files_before) == ["08", "09"]
    assert (
        to_row_tuples(
            maintenance.relocate_misplaced_rows(table, HOURLY, "ctime", quarantine_path)
        )
        == []
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_merge_moves_keys_and_rewrites_only_changed_partitions(
    table, monkeypatch, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr("tidegate.execution.MAX_BROADCAST_BYTES", 0)
    keyed_table = KeyedTable(table, HOURLY, "deviceId", "ctime", ["name"])
    unchanged_rows = [make_device_row("newer", "08:30"), make_device_row("", "10:00")]
    keyed_table.load(
        make_table_df(
            table,
            *unchanged_rows,
            make_device_row("moves", "09:00"),
            make_device_row("tie", "10:00", name=None),
        )
    )
    files_before = data_files(table.path)

    upserted_rows = [
        make_device_row("moves", "11:00"),
        make_device_row("tie", "10:00", name="b"),
        make_device_row("new", "12:00"),
    ]
    ignored_rows = [
        make_device_row("newer", "08:00"),
        make_device_row("tie", "10:00", name="a"),
        make_device_row(None, "13:00"),
    ]
    keyed_table.merge(
        make_table_df(
            table,
            *upserted_rows,
            *ignored_rows,
            *upserted_rows,
            make_device_row("untimed", None, h="13"),
        )
    )
    assert_same_rows(table.catalog.read(), unchanged_rows + upserted_rows)
    assert hour_partition("09") not in table.partitions() and hours_with_original_files(
        table, files_before
    ) == ["08"]

    files_after = data_files(table.path)
    keyed_table.merge(make_table_df(table, *upserted_rows, *ignored_rows))
    assert data_files(table.path) == files_after


def test_single_key_merge_skips_unrelated_files(work):
    columns = DEVICE_EVENT.fields
    path = work.claim("t")
    table = PartitionedTable(work.spark, path, columns, HOURLY.keys, target_bytes=1500)
    keyed_table = KeyedTable(table, HOURLY, "deviceId", "ctime", ["name"])
    rows = [make_device_row(f"d{n}", f"0{8 + n % 2}:00") for n in range(1000)]
    keyed_table.load(make_table_df(table, *rows))
    files_before = set(data_files(table.path))

    with reads_of(table.path) as files_read:
        keyed_table.merge(make_table_df(table, make_device_row("d0", "09:30")))
    assert len(files_before) == 32 and len(files_read) == 2
    assert set() < files_before - set(data_files(table.path)) <= files_read

    assert (
        crash_at_every_step(
            lambda: keyed_table.merge(
                make_table_df(table, make_device_row("d1", "10:30"))
            )
        )
        > 1
    )
    assert_same_rows(
        table.read(),
        [make_device_row("d0", "09:30"), make_device_row("d1", "10:30"), *rows[2:]],
    )

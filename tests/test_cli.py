from __future__ import annotations

from dataclasses import replace

import pytest

from tests.disk import data_files
from tests.logs import DAY, ad_payload, device_payload, record
from tidegate.cli import JOBS, main
from tidegate.jobs.table_ingest import DeviceHourlyIngest
from tidegate.plans.common import device_settings
from tidegate.storage.catalog import TableMismatchError
from tidegate.streaming.metrics import read_metrics


def test_ingest_drain_compact_and_expire_table(work, topic, capsys):
    topic.send(ad_payload("10:00"), ad_payload("10:05"))
    table_args = [
        "--catalog",
        "spark_catalog",
        "--database",
        "default",
        "--table",
        work.name,
    ]
    path_args = [
        "--source",
        topic.path,
        "--path",
        work.claim("t"),
        "--metrics-path",
        work.claim("m"),
    ]
    main(
        [
            "ingest",
            "ad-log",
            "--consumer-group",
            "g",
            *table_args,
            *path_args,
            "--drain",
        ]
    )
    assert capsys.readouterr().out.split() == [f"logday={DAY}/h=10/m=05"]
    assert read_metrics(work.spark, path_args[-1]).first().backlog_messages == 0

    main(["table", "compact", work.name])
    main(["table", "expire", work.name, "--cutoff", f"{DAY}T10:01:00Z"])
    assert capsys.readouterr().out.split() == [f"logday={DAY}/h=10/m=00"]
    assert [row.m for row in work.spark.table(work.name).collect()] == ["05"]


@pytest.mark.parametrize("traits", [{"versioned": True}, {"zone": "Europe/Berlin"}])
def test_maintenance_reads_layout_from_table_metadata(work, topic, traits):
    base_settings = device_settings(work, topic.path, max_batch_bytes=1)
    job = DeviceHourlyIngest(work.spark, replace(base_settings, **traits))
    topic.send(
        device_payload("08:10", "old"),
        device_payload("09:10", "a"),
        device_payload("12:00", "open"),
    )
    topic.send(device_payload("09:20", "late"))
    job.catch_up()

    main(["table", "compact", base_settings.table])
    compacted_files = data_files(base_settings.path)
    quarantine_args = ["--quarantine-path", work.claim("untimed")]
    main(
        [
            "table",
            "refile",
            base_settings.table,
            "--time-field",
            "ctime",
            *quarantine_args,
        ]
    )
    assert data_files(base_settings.path) == compacted_files
    main(["table", "expire", base_settings.table, "--cutoff", f"{DAY}T09:00:00Z"])
    assert sorted(row.deviceId for row in job.table.catalog.read().collect()) == [
        "a",
        "late",
    ]

    work.spark.sql(f"DROP TABLE {base_settings.table}")
    assert (
        DeviceHourlyIngest(work.spark, job.settings).table.catalog.read().count() == 2
    )
    with pytest.raises(TableMismatchError, match="is a table with"):
        DeviceHourlyIngest(work.spark, base_settings)


def test_erase_deletes_rows_by_device_id(work, topic, capsys):
    job = DeviceHourlyIngest(work.spark, device_settings(work, topic.path))
    ids_path = work.claim("ids")
    topic.send(
        device_payload("08:10", "a"),
        device_payload("09:10", "gone"),
        device_payload("09:20", "b"),
    )
    job.catch_up()
    job.drain()
    work.spark.sql("SELECT 'gone' AS deviceId").write.parquet(ids_path)
    main(
        [
            "table",
            "erase",
            job.settings.table,
            "--id-column",
            "deviceId",
            "--ids-path",
            ids_path,
        ]
    )
    assert capsys.readouterr().out == f"logday={DAY}/h=09\n"
    assert sorted(row.deviceId for row in job.table.catalog.read().collect()) == [
        "a",
        "b",
    ]


def test_ingest_by_name(work, stream):
    stream.send(record("early"), arrival="11:59:59")
    stream.send(record("on_time"), arrival="12:00")
    path = work.claim("out")
    start_args = [
        "--start-position",
        "at_timestamp",
        "--start-time",
        f"{DAY}T12:00:00Z",
    ]
    main(
        [
            "ingest",
            "by-name",
            "--source",
            stream.path,
            "--path",
            path,
            *start_args,
            "--catch-up",
        ]
    )
    assert [name for name in work.names(path) if "=" in name] == ["name=on_time"]


def test_list_and_run_plans(work, data_dir, capsys):
    main(["plans"])
    assert "sentinel_accounting\n    Account for" in capsys.readouterr().out

    path = work.claim("result")
    main(["plan", "sentinel_accounting", "--data-dir", data_dir, "--output", path])
    assert work.spark.read.parquet(path).filter("n_stored > 0").count() > 0


@pytest.mark.parametrize("job", JOBS)
def test_error_message_includes_missing_parameter(job, capsys):
    with pytest.raises(SystemExit):
        main(["ingest", job, "--source", "anything"])
    assert "missing parameter: path" in capsys.readouterr().err

"""The command line: run an ingest job, maintain a table, or run a plan over a data set."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields

from pyspark.sql import SparkSession

from tidegate.functions.time_layout import TimeLayout, get_layout_for_keys
from tidegate.jobs.archive import ArchiveSettings, TextArchive
from tidegate.jobs.bucket_ingest import BucketIngest, BucketSettings
from tidegate.jobs.counters import AdCounts, DecodeQuality
from tidegate.jobs.dead_letters import DeadLetters
from tidegate.jobs.declared_ingest import DeclaredIngest, DeclaredSettings
from tidegate.jobs.erasure import erase_from_table
from tidegate.jobs.generated import GeneratedIngest, GeneratedSettings
from tidegate.jobs.monitoring import record_metrics
from tidegate.jobs.record_ingest import RecordIngest
from tidegate.jobs.settings import SettingsError, StreamSettings, TopicSettings
from tidegate.jobs.table_ingest import (
    AdLogIngest,
    AdLogSettings,
    DeviceHourlyIngest,
    DeviceHourlySettings,
    TableIngest,
)
from tidegate.jobs.upsert import DeviceUpsert, UpsertSettings
from tidegate.operators import maintenance
from tidegate.plans.index import all_plans
from tidegate.session import build_session
from tidegate.storage.files import set_file_threads
from tidegate.storage.replacement import RETIRED_FOLDER
from tidegate.storage.scratch import temporary_results
from tidegate.storage.sized_writer import TARGET_FILE_BYTES
from tidegate.storage.table import PartitionedTable
from tidegate.storage.versioned import VersionedTable, open_table
from tidegate.streaming.rollup import DailyRollup

JOBS = {
    "ad-log": (AdLogIngest, AdLogSettings),
    "device-hourly": (DeviceHourlyIngest, DeviceHourlySettings),
    "declared": (DeclaredIngest, DeclaredSettings),
    "by-name": (BucketIngest, BucketSettings),
    "records": (RecordIngest, StreamSettings),
    "archive": (TextArchive, ArchiveSettings),
    "upsert": (DeviceUpsert, UpsertSettings),
    "generated": (GeneratedIngest, GeneratedSettings),
    "dead-letters": (DeadLetters, TopicSettings),
    "decode-quality": (DecodeQuality, TopicSettings),
    "ad-counts": (AdCounts, TopicSettings),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if arguments.file_threads:
        set_file_threads(arguments.file_threads)
    try:
        arguments.run(arguments)
    except SettingsError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidegate", description=__doc__)
    parser.add_argument(
        "--metastore", help="URI of a Hive metastore; else the session's catalog"
    )
    parser.add_argument(
        "--shared-folder", help="for intermediate data; else spark.checkpoint.dir"
    )
    parser.add_argument(
        "--file-threads", type=int, help="how many renames run at a time; else 8"
    )
    commands = parser.add_subparsers(required=True)
    _add_job_commands(commands.add_parser("ingest", help="run a streaming job"))
    _add_maintenance_commands(
        commands.add_parser("table", help="maintain a catalog table")
    )

    plan = commands.add_parser("plan", help="run a ready-made plan over a data set")
    plan.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="see the command `plans`"
    )
    plan.add_argument(
        "--data-dir", required=True, help="the folder that holds the tables"
    )
    plan.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    plan.set_defaults(run=_run_plan)
    commands.add_parser("plans", help="tell what each plan does").set_defaults(
        run=_list_plans
    )
    return parser


def _add_job_commands(parser: argparse.ArgumentParser) -> None:
    jobs = parser.add_subparsers(dest="job", required=True)
    parser.set_defaults(run=_run_job)
    for name, (job_class, settings_class) in JOBS.items():
        job = jobs.add_parser(
            name,
            help=inspect.getdoc(job_class).splitlines()[0],
            epilog="\n\n".join(
                map(inspect.getdoc, reversed(settings_class.__mro__[:-1]))
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for setting in fields(settings_class):
            hint = (
                "required"
                if setting.default is MISSING
                else f"default: {setting.default}"
            )
            job.add_argument(
                f"--{setting.name.replace('_', '-')}", help=hint, metavar="VALUE"
            )
        job.add_argument(
            "--metrics-path", help="record the metrics of each batch in this folder"
        )
        job.add_argument(
            "--catch-up", action="store_true", help="stop at the end of the source"
        )
        job.set_defaults(finish=None)
        if issubclass(job_class, TableIngest):
            _add_finish_flag(
                job, "drain", "catch up, then commit the partitions that are still open"
            )
        if job_class is BucketIngest:
            _add_finish_flag(
                job, "compact", "catch up, then merge the small files of each folder"
            )


def _add_finish_flag(job: argparse.ArgumentParser, method: str, purpose: str) -> None:
    job.add_argument(
        f"--{method}", dest="finish", action="store_const", const=method, help=purpose
    )


def _add_maintenance_commands(parser: argparse.ArgumentParser) -> None:
    tasks = parser.add_subparsers(required=True)

    def add(run: Callable[[argparse.Namespace], None], **required: str) -> None:
        task = tasks.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=run.__doc__
        )
        task.set_defaults(run=run)
        task.add_argument("table", help="the table's name in the catalog")
        task.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)
        for name, meaning in required.items():
            task.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=meaning
            )

    add(_compact)
    add(_register)
    add(_expire, cutoff="an ISO time")
    add(
        _refile,
        time_field="holds epoch milliseconds",
        quarantine_path="for rows without a time",
    )
    add(
        _erase,
        id_column="the column that is compared",
        ids_path="Parquet with that column",
    )
    add(_summarise, summary_path="where the summary is kept")
    add(_retire_versions, keep="how many versions of each partition stay")


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    shared = (
        {"spark.checkpoint.dir": arguments.shared_folder}
        if arguments.shared_folder
        else {}
    )
    return build_session(metastore_uri=arguments.metastore, overrides=shared)


def _run_job(arguments: argparse.Namespace) -> None:
    job_class, settings_class = JOBS[arguments.job]
    given = {
        each.name: getattr(arguments, each.name) for each in fields(settings_class)
    }
    settings = settings_class.from_mapping(given)
    job = job_class(_create_session(arguments), settings)
    if arguments.metrics_path:
        record_metrics(job, arguments.metrics_path)
    if not (arguments.catch_up or arguments.finish):
        job.start().awaitTermination()
        return
    job.catch_up()
    if arguments.finish:
        print(*getattr(job, arguments.finish)(), sep="\n")


def _table(arguments: argparse.Namespace) -> PartitionedTable:
    return open_table(
        _create_session(arguments), arguments.table, arguments.target_file_bytes
    )


def _load_table_and_layout(
    arguments: argparse.Namespace,
) -> tuple[PartitionedTable, TimeLayout]:
    table = _table(arguments)
    return table, get_layout_for_keys(table.keys).in_zone(table.zone)


def _compact(arguments: argparse.Namespace) -> None:
    """Merge the small files of each partition."""
    print(*maintenance.compact(_table(arguments)), sep="\n")


def _register(arguments: argparse.Namespace) -> None:
    """Make the catalog show every stored partition that names a real time."""
    print(
        *maintenance.register_valid_partitions(*_load_table_and_layout(arguments)),
        sep="\n",
    )


def _expire(arguments: argparse.Namespace) -> None:
    """Drop the partitions that end at or before a cutoff."""
    table, layout = _load_table_and_layout(arguments)
    print(
        *maintenance.drop_expired_partitions(table, layout, arguments.cutoff), sep="\n"
    )
    print(
        f"{table.retired_bytes()} bytes are left in {table.path}/{RETIRED_FOLDER}",
        file=sys.stderr,
    )


def _refile(arguments: argparse.Namespace) -> None:
    """Move each row to the partition of its event time."""
    table, layout = _load_table_and_layout(arguments)
    maintenance.relocate_misplaced_rows(
        table, layout, arguments.time_field, arguments.quarantine_path
    ).show()


def _erase(arguments: argparse.Namespace) -> None:
    """Remove all rows of the listed ids."""
    table = _table(arguments)
    ids = table.spark.read.parquet(arguments.ids_path).select(arguments.id_column)
    folders, retired_bytes = erase_from_table(table, arguments.id_column, ids)
    print(*folders, sep="\n")
    if retired_bytes:
        print(
            f"to finish, purge {retired_bytes} bytes in {table.path}/{RETIRED_FOLDER}",
            file=sys.stderr,
        )


def _summarise(arguments: argparse.Namespace) -> None:
    """Bring the daily summary of an hourly device table up to date."""
    print(*DailyRollup(_table(arguments), arguments.summary_path).refresh(), sep="\n")


def _retire_versions(arguments: argparse.Namespace) -> None:
    """Retire the old versions of a versioned table."""
    table = VersionedTable.named(_create_session(arguments), arguments.table)
    print(*table.retire_versions(int(arguments.keep)), sep="\n")


def _list_plans(arguments: argparse.Namespace) -> None:
    for name, plan in all_plans().items():
        print(f"{name}\n    {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    with temporary_results(spark):
        result = all_plans()[arguments.name](spark, arguments.data_dir)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(truncate=60)

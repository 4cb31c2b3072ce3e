"""A daily rollup updated incrementally from commits to the hourly device table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.execution import cached
from tidegate.functions.time_layout import DAILY, HOURLY
from tidegate.storage.table import PartitionedTable, TableEdit


def aggregate_daily_totals_by_name(counts_df: DataFrame) -> DataFrame:
    """Aggregate hourly counts into total rows, distinct devices and hours per day and name."""
    hour_bit = F.expr("shiftleft(1, int(h))")
    per_device_df = counts_df.groupBy("logday", "name", "deviceId").agg(
        F.sum("count").alias("n_rows"), F.bit_or(hour_bit).alias("hours")
    )
    return per_device_df.groupBy("logday", "name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("deviceId").alias("n_devices"),
        F.bit_count(F.bit_or("hours")).cast("bigint").alias("n_hours"),
    )


class DailyRollup:
    """Keeps `summary` in sync with the hourly partitions that have a success marker.

    An hourly partition is read only if its files have changed since the last refresh. Its counts
    by name and device overwrite that hour in an intermediate table, from which the day is
    re-aggregated. Republished hours are therefore not double-counted, and days without new commits
    are skipped.

    The ingest job can run `after_commit` as a commit policy after writing success markers. If late
    rows often reopen large partitions, call `refresh` on a schedule instead, from any process.
    """

    def __init__(self, hourly_table: PartitionedTable, path: str):
        summary_schema = "name string, n_rows bigint, n_devices bigint, n_hours bigint"
        counts_schema = "name string, deviceId string, count bigint"
        self._hourly = hourly_table
        self._counts = PartitionedTable(
            hourly_table.spark, f"{path}/_hours", counts_schema, HOURLY.keys
        )
        self.summary = PartitionedTable(
            hourly_table.spark, path, summary_schema, DAILY.keys
        )

    def refresh(self) -> list[str]:
        """Recompute the summary for every day with a new commit, and return those days."""
        return self._refresh(self._hourly.partitions())

    def after_commit(self, committed_partitions: Sequence[str]) -> None:
        """Refresh only the days that contain the given hourly partitions."""
        days = {_get_day_partition(partition) for partition in committed_partitions}
        self._refresh([f"{day}/h={hour:02d}" for day in days for hour in range(24)])

    def _refresh(self, hours: Sequence[str]) -> list[str]:
        edit = TableEdit(self.summary, self._counts)
        previous_digests = edit.last_note or {}
        files = self._hourly.stored_files(self._hourly.marked(hours))
        digests = {hour: _hash_file_names(names) for hour, names in files.items()}
        changed_hours = {
            hour for hour in digests if digests[hour] != previous_digests.get(hour)
        }
        days = set(map(_get_day_partition, changed_hours))
        if changed_hours:
            unchanged_df = self._counts.read(
                hour
                for hour in files.keys() - changed_hours
                if _get_day_partition(hour) in days
            )
            events_df = self._hourly.read(changed_hours)
            with (
                cached(
                    events_df.groupBy("name", "deviceId", *HOURLY.keys).count()
                ) as counts_df,
                cached(
                    aggregate_daily_totals_by_name(unchanged_df.unionByName(counts_df))
                ) as totals_df,
            ):
                counts_change = self._counts.stage(counts_df, replacing=changed_hours)
                edit.commit(
                    counts_change,
                    self.summary.stage(totals_df, replacing=days),
                    note=previous_digests | digests,
                )
        return sorted(days)


def _get_day_partition(partition: str) -> str:
    return partition.partition("/")[0]


def _hash_file_names(file_names: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(file_names)).encode()).hexdigest()[:16]

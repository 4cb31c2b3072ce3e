"""Deduplication and idempotent upserts on plain Parquet, keeping the latest row per key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidegate.execution import (
    estimate_broadcast_bytes,
    broadcast_if_small,
    cached,
    fits_broadcast,
)
from tidegate.functions.clock import event_time
from tidegate.functions.time_layout import TimeLayout
from tidegate.storage.key_ranges import may_contain_slots, key_slot, stage_by_key
from tidegate.storage.partitions import get_row_partition, sum_by_partition
from tidegate.storage.sized_writer import is_small_file, estimate_row_bytes
from tidegate.storage.table import (
    StagedChange,
    PartitionedTable,
    StoredFiles,
    TableEdit,
    get_relative_file_paths,
)

# Optional string column that records the operation that last wrote each row.
LAST_CHANGE = "last_change"
LOADED = "loaded"
INSERTED = "inserted"
UPDATED = "updated"


def deduplicate_events(
    df: DataFrame, event_id_col: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Drop exact duplicates and rows already in `existing_df`. Rows with a null ID are all kept."""
    has_id = F.col(event_id_col).isNotNull()
    deduplicated_df = df.filter(has_id).distinct()
    if existing_df is not None:
        ids_df = broadcast_if_small(df.filter(has_id).select(event_id_col))
        deduplicated_df = deduplicated_df.subtract(
            existing_df.join(ids_df, event_id_col, "left_semi").select(df.columns)
        )
    return deduplicated_df.unionByName(df.filter(~has_id))


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per `key`, partitioned by the event time of that row.

    For each key, the row with the greatest `time_field` is kept, with ties resolved by the greatest
    `tie_breakers` (nulls sort lowest). Taking a maximum makes merges idempotent and
    order-independent. Rows without a key or an event time are dropped.
    """

    table: PartitionedTable
    layout: TimeLayout
    key: str
    time_field: str
    tie_breakers: Sequence[str]

    def load(self, df: DataFrame) -> None:
        """Run the initial load of historical data, or merge it if the table is not empty."""
        table, edit = self.table, TableEdit(self.table)
        if table.partitions():
            self.merge(df)
            return
        with cached(self._as_stored(self._winners(df), F.lit(LOADED))) as initial_df:
            partition_sizes = (
                initial_df.groupBy(*table.keys).agg(self._n_bytes()).collect()
            )
            partition_sizes = sum_by_partition(partition_sizes, table.keys, "n_bytes")
            staging_dir = stage_by_key(table, initial_df, self.key, partition_sizes)
        edit.commit(table.change_from(staging_dir, lambda name: True))

    def merge(self, df: DataFrame) -> None:
        """Upsert rows into the table in a single commit."""
        edit = TableEdit(self.table)
        if change := self.stage_merge(df):
            edit.commit(change)

    def stage_merge(self, df: DataFrame) -> StagedChange | None:
        """Stage a merge, or return None if it would be a no-op.

        Reads only files whose hash range covers an incoming key. Rewrites only files that contain
        a superseded row, and small files whose hash range receives a new row.
        """
        with cached(self._winners(df)) as latest_df:
            key_size = estimate_broadcast_bytes(latest_df.select(self.key).schema)
            key_bytes, slots = latest_df.agg(F.sum(key_size), self._slots()).first()
            if not slots:
                return None
            stored_files = self.table.stored_files(self.table.partitions())
            candidate_files = [
                path
                for path in get_relative_file_paths(stored_files)
                if may_contain_slots(path, slots)
            ]
            with cached(
                self._improvements(latest_df, candidate_files, key_bytes)
            ) as upserts_df:
                return self._stage_changes(upserts_df, stored_files, key_bytes)

    def _stage_changes(
        self, upserts_df: DataFrame, stored_files: StoredFiles, key_bytes: int
    ) -> StagedChange | None:
        table = self.table
        origins = F.collect_set("_from").alias("origins")
        partition_stats = (
            upserts_df.groupBy(*table.keys)
            .agg(self._n_bytes(), self._slots(), origins)
            .collect()
        )
        if not partition_stats:
            return None
        rewrite_files = self._files_to_rewrite(partition_stats, stored_files)
        partition_sizes = sum_by_partition(partition_stats, table.keys, "n_bytes")
        partition_sizes.update(
            {
                name: sum(stored_files.get(name, {}).values())
                for name in {*partition_sizes, *rewrite_files}
            }
        )

        updated_keys = broadcast_if_small(
            upserts_df.filter("_from IS NOT NULL").select(self.key), key_bytes
        )
        unchanged_df = table.read(get_relative_file_paths(rewrite_files)).join(
            updated_keys, self.key, "left_anti"
        )
        staging_dir = stage_by_key(
            table,
            unchanged_df.unionByName(upserts_df.select(unchanged_df.columns)),
            self.key,
            partition_sizes,
        )
        partial_rewrites = {
            name: files
            for name, files in rewrite_files.items()
            if len(files) < len(stored_files[name])
        }
        change = table.change_from(
            staging_dir,
            lambda name: True,
            replacing=rewrite_files.keys() - partial_rewrites,
        )
        return change | {"merged": partial_rewrites}

    def _files_to_rewrite(
        self, partition_stats: Sequence[Row], stored_files: StoredFiles
    ) -> dict[str, list[str]]:
        keys = self.table.keys
        rewrite_files = defaultdict(set)
        for stats in partition_stats:
            for origin in stats.origins:
                rewrite_files[get_row_partition(origin, keys)].add(origin.file_name)
            for name, size in stored_files.get(
                get_row_partition(stats, keys), {}
            ).items():
                if is_small_file(size, self.table.target_bytes) and may_contain_slots(
                    name, stats.slots
                ):
                    rewrite_files[get_row_partition(stats, keys)].add(name)
        return {partition: sorted(names) for partition, names in rewrite_files.items()}

    def _winners(self, df: DataFrame) -> DataFrame:
        is_valid = F.col(self.key).isNotNull() & event_time(self.time_field).isNotNull()
        return (
            df.filter(is_valid)
            .groupBy(self.key)
            .agg(F.max(self._rank()).alias("_best"))
        )

    def _improvements(
        self, latest_df: DataFrame, files: Sequence[str], key_bytes: int
    ) -> DataFrame:
        """Return the rows to insert or update, with each superseded row's file in `_from`."""
        origin = F.struct(*self.table.keys, "file_name").alias("_from")
        existing_rank = self._rank().alias("_held")
        existing_df = self.table.read_with_files(files).select(
            self.key, existing_rank, origin
        )
        if fits_broadcast(key_bytes):
            # Broadcast a small key set to filter during the scan and avoid shuffling whole files.
            existing_df = existing_df.join(
                F.broadcast(latest_df.select(self.key)), self.key, "left_semi"
            )
        is_new = F.col("_held").isNull()
        upserts_df = latest_df.join(existing_df, self.key, "left").filter(
            is_new | F.expr("_best > _held")
        )
        return self._as_stored(upserts_df, F.when(is_new, INSERTED).otherwise(UPDATED))

    def _slots(self) -> Column:
        return F.sort_array(F.collect_set(key_slot(self.key))).alias("slots")

    def _n_bytes(self) -> Column:
        return F.sum(estimate_row_bytes(self.table.columns)).alias("n_bytes")

    def _rank(self) -> Column:
        return F.struct(self.time_field, *self.tie_breakers)

    def _as_stored(self, latest_df: DataFrame, last_change: Column) -> DataFrame:
        flattened_df = latest_df.select(
            "*", "_best.*", last_change.alias(LAST_CHANGE)
        ).drop("_best")
        return flattened_df.withColumns(self.layout.values(event_time(self.time_field)))

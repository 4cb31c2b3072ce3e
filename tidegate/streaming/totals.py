"""Running totals persisted as tables.

State lives in tables rather than a state store, so arbitrarily late rows are still counted. Each
batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import broadcast_if_small, cached, run_together
from tidegate.functions.time_layout import HOURLY, MINUTELY
from tidegate.storage.ledger import Plan
from tidegate.storage.partitions import get_row_partition, sum_by_partition
from tidegate.storage.sized_writer import estimate_row_bytes
from tidegate.storage.table import StagedChange, PartitionedTable
from tidegate.streaming.sink import Batch, TableSink

# Maps each column to the function that merges its partial aggregates, e.g. {"n": F.sum, "first": F.min}.
Aggregations = Mapping[str, Callable[[str], Column]]


def stage_totals(
    table: PartitionedTable, df: DataFrame, aggregations: Aggregations
) -> StagedChange:
    """Stage a merge of `df` into the table's totals, grouping by all non-aggregated columns."""
    group_cols = [name for name in table.schema.names if name not in aggregations]
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    with cached(df.groupBy(*group_cols).agg(*agg_exprs)) as batch_totals_df:
        partition_sizes = (
            batch_totals_df.groupBy(*table.keys)
            .agg(F.sum(estimate_row_bytes(table.columns)))
            .collect()
        )
        raw_bytes = {
            get_row_partition(row, table.keys): row[-1] for row in partition_sizes
        }
        existing_files = table.stored_files(raw_bytes)
        stored_bytes = {
            partition: sum(files.values())
            for partition, files in existing_files.items()
        }
        merged_df = batch_totals_df
        if stored_bytes:
            merged_df = (
                table.read(stored_bytes)
                .unionByName(batch_totals_df)
                .groupBy(*group_cols)
                .agg(*agg_exprs)
            )
        return table.stage(
            merged_df,
            replacing=stored_bytes,
            raw_bytes=raw_bytes,
            stored_bytes=stored_bytes,
        )


class TotalsSink(TableSink):
    """Merges each batch into the table's running totals. Input rows must have the table's columns."""

    def __init__(
        self, table: PartitionedTable, state_path: str, aggregations: Aggregations
    ):
        super().__init__(table, state_path)
        self._folds = aggregations

    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        return {"changes": [stage_totals(self.table, batch.rows, self._folds)]}


class AdCountsSink(TableSink):
    """Maintains exact counts of ad events and distinct IDs per event-time minute and ad type.

    Input rows must include `minute`, in epoch seconds, and its partition columns.
    Counted IDs are appended to a deduplication table in the same commit. That table is
    partitioned by minute, so a late row only requires reading the IDs for its own minute.
    """

    tally_keys = MINUTELY.keys

    def __init__(self, spark: SparkSession, path: str, state_path: str):
        counts_schema = (
            "minute_start timestamp, ad_type int, n_events bigint, n_uuids bigint"
        )
        ids_schema = "minute bigint, ad_type int, uuid string"
        self._seen = PartitionedTable(spark, f"{path}/_seen", ids_schema, MINUTELY.keys)
        super().__init__(
            PartitionedTable(spark, path, counts_schema, HOURLY.keys),
            state_path,
            self._seen,
        )

    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        raw_bytes = sum_by_partition(batch.tallies, MINUTELY.keys, "n_bytes")
        existing_files = self._seen.stored_files(raw_bytes)
        seen_ids_df = self._seen.read(existing_files)
        if existing_files:
            seen_ids_df = seen_ids_df.join(
                broadcast_if_small(batch.rows.select("uuid")), "uuid", "left_semi"
            )

        # A single aggregation replaces an anti join and combines duplicates before the shuffle.
        dedup_cols = self._seen.columns.names
        id_counts_df = (
            batch.rows.selectExpr(*dedup_cols, "1 AS n_events", "false AS seen")
            .union(seen_ids_df.selectExpr(*dedup_cols, "0", "true"))
            .groupBy(*dedup_cols)
            .agg(F.sum("n_events").alias("n_events"), F.max("seen").alias("seen"))
            .filter("n_events > 0")
            .withColumn("n_uuids", F.expr("bigint(uuid IS NOT NULL AND NOT seen)"))
        )
        with cached(id_counts_df):
            minute_start = F.timestamp_seconds("minute")
            with_partitions_df = id_counts_df.withColumns(
                {"minute_start": minute_start, **MINUTELY.values(minute_start)}
            )
            new_ids_df = with_partitions_df.filter("n_uuids = 1")
            changes = run_together(
                self.spark,
                lambda: stage_totals(
                    self.table,
                    with_partitions_df,
                    {"n_events": F.sum, "n_uuids": F.sum},
                ),
                lambda: self._seen.stage_append(
                    new_ids_df, existing_files, raw_bytes=raw_bytes
                ),
            )
        return {"changes": changes}

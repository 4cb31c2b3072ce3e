"""Split ordered groups of rows into segments by size, age and idle time, in parallel.

A segment's end depends on its start, so segment numbers are assigned in a single pass from a known
segment start. For a group that fits in one block of rows, that is the group's first row.

A larger group is range-partitioned into blocks, and each block's entry point (its first segment
start) is precomputed. Only rows near the start of a block are candidates, and a task computes the
block's end state for each of them. These summaries have the same schema as their input and are
merged recursively until they fit in one task, which scans them to resolve each block's entry point.
A task never holds more than one block, or the numeric state for two segments' rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.execution import create_lookup_df, parallelism
from tidegate.operators import segment_walk
from tidegate.operators.segment_walk import (
    number_sorted_rows,
    summarise_block,
    walk_block,
)
from tidegate.operators.spread import salted_join
from tidegate.storage.scratch import materialize

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(segment_walk)

_BLOCK_ROWS = 1_000_000
_MICROS_PER_SECOND = 1_000_000
_BLOCK_KEYS = ["_group", "_block"]
_ENTRY_SCHEMA = "group int, unit bigint, entry bigint, opened_before bigint"


@dataclass(frozen=True)
class RollRule:
    """Rolling policy that determines when a row starts a new segment.

    With `may_overflow`, a segment rolls over after it exceeds `max_bytes`; otherwise, before it
    would. A row also starts a new segment if its timestamp is at least `max_age_seconds` after the
    segment's first row, or at least `max_idle_seconds` after the previous row.
    """

    max_bytes: int
    may_overflow: bool = False
    max_age_seconds: int | None = None
    max_idle_seconds: int | None = None


def number_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rule: RollRule,
    *,
    size: str,
    time: str | None = None,
    totals: Mapping[str, Column] | None = None,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based `segment_no` within each group, plus any per-segment aggregates in `totals`.

    `keys` must be non-null, and `order_by` must be unique within a group.
    """
    spark, keys, totals = df.sparkSession, list(keys), totals or {}
    segment_keys = [*keys, "segment_no"]
    output_cols = [*df.columns, "segment_no", *totals]
    time_micros = F.unix_micros(time) if time else F.lit(0)
    df = df.withColumns({"_size": F.col(size), "_clock": time_micros})

    def get_task_count(n_rows: int) -> int:
        return max(parallelism(spark), math.ceil(n_rows / block_rows))

    large_group_key = F.when(F.col("count") > block_rows, F.struct(*keys))
    row_counts = dict(
        df.groupBy(keys).count().groupBy(large_group_key).sum("count").collect()
    )
    n_small_tasks = get_task_count(row_counts.pop(None, 0))

    def segment_small_groups(small_df: DataFrame) -> DataFrame:
        parts = _number_small_groups(
            small_df.repartition(n_small_tasks, *keys), keys, order_by, rule
        )
        window_aggs = {
            name: agg.over(Window.partitionBy(segment_keys))
            for name, agg in totals.items()
        }
        return reduce(
            DataFrame.union,
            (part.withColumns(window_aggs).select(output_cols) for part in parts),
        )

    if not row_counts:
        return segment_small_groups(df)

    group_ids = [(*key, group_id) for group_id, key in enumerate(row_counts)]
    large_keys_df = create_lookup_df(
        spark, group_ids, df.selectExpr(*keys, "0 AS _group").schema
    )
    n_blocks = get_task_count(sum(row_counts.values()))
    large_df = _number_by_block(
        df.join(large_keys_df, keys), order_by, rule, n_blocks, block_rows
    )
    if totals:
        # Avoid a window here: a segment of a large group can hold any number of zero-byte rows.
        large_df = materialize(large_df)
        totals_df = large_df.groupBy(segment_keys).agg(
            *(totals[name].alias(name) for name in totals)
        )
        large_df = salted_join(large_df, totals_df, segment_keys, order_by)
    return segment_small_groups(df.join(large_keys_df, keys, "left_anti")).union(
        large_df.select(output_cols)
    )


def _number_small_groups(
    df: DataFrame, keys: list[str], order_by: Sequence[str], rule: RollRule
) -> list[DataFrame]:
    """Assign segment numbers to small groups and return the DataFrames to union.

    Under a size-only rule, groups that fit in one segment skip `_number_groups` and stay in the JVM.
    """
    if rule.max_age_seconds is not None or rule.max_idle_seconds is not None:
        return [_number_groups(df, keys, order_by, rule)]
    fits_one_segment = F.sum("_size").over(Window.partitionBy(*keys)) <= rule.max_bytes
    # Set `_clock` here so both branches need the same input columns and reuse one shuffle.
    df = df.withColumns({"_fits": fits_one_segment, "_clock": F.lit(0)})
    single_segment_df = df.where("_fits").withColumn(
        "segment_no", F.lit(1).cast("long")
    )
    return [
        single_segment_df,
        _number_groups(df.where("NOT _fits"), keys, order_by, rule),
    ]


def _number_groups(
    df: DataFrame, keys: list[str], order_by: Sequence[str], rule: RollRule
) -> DataFrame:
    """Number segments from each group's first row. Each group must already be in one partition."""

    def to_micros(seconds: int | None) -> float:
        return math.inf if seconds is None else seconds * _MICROS_PER_SECOND

    assign_segments = partial(
        number_sorted_rows,
        keys=keys,
        max_bytes=rule.max_bytes,
        may_overflow=rule.may_overflow,
        max_age=to_micros(rule.max_age_seconds),
        max_idle=to_micros(rule.max_idle_seconds),
    )
    schema = StructType([*df.schema]).add("segment_no", "long")
    return df.sortWithinPartitions(*keys, *order_by).mapInArrow(assign_segments, schema)


def _number_by_block(
    df: DataFrame,
    order_by: Sequence[str],
    rule: RollRule,
    n_blocks: int,
    block_rows: int,
) -> DataFrame:
    position_cols = {
        "_position": F.monotonically_increasing_id(),
        "_block": F.spark_partition_id(),
    }
    blocks_df = df.repartitionByRange(n_blocks, "_group", *order_by)
    sorted_df = materialize(
        blocks_df.sortWithinPartitions("_group", *order_by).withColumns(position_cols)
    )

    gauges_df, gauges = _with_gauges(sorted_df, rule, n_blocks)
    entries_df = _compute_block_entries(gauges_df, gauges, n_blocks, block_rows).toDF(
        *_BLOCK_KEYS, "_entry", "_before"
    )
    joined_df = sorted_df.join(materialize(entries_df), _BLOCK_KEYS)
    # Rows before a block's entry point belong to the last segment started in an earlier block.
    flagged_df = joined_df.withColumn("_entered", F.expr("_position >= _entry"))
    numbered_df = _number_groups(
        flagged_df.repartitionById(n_blocks, "_block"),
        ["_group", "_entered"],
        ["_position"],
        rule,
    )
    return numbered_df.withColumn(
        "segment_no", F.expr("_before + if(_entered, segment_no, 0)")
    )


def _with_gauges(
    sorted_df: DataFrame, rule: RollRule, n_blocks: int
) -> tuple[DataFrame, list[str]]:
    """Encode `rule` as gauge columns for `segment_walk`. Return the DataFrame and gauge names."""
    group_window = Window.partitionBy("_group").orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs_df = sorted_df.groupBy(_BLOCK_KEYS).agg(
        F.zeroifnull(F.sum(F.sum("_size")).over(preceding_blocks)).alias(
            "_bytes_before"
        ),
        F.lag(F.max_by("_clock", "_position"))
        .over(group_window)
        .alias("_clock_before"),
        F.max(F.max("_clock")).over(preceding_blocks).alias("_latest_before"),
    )
    block_window = Window.partitionBy("group", "block").orderBy("_position")
    size = F.col("_size")
    time_micros = F.col("_clock")
    bytes_before = F.col("_bytes_before") + F.sum(size).over(block_window) - size
    byte_limit = bytes_before + rule.max_bytes + 1
    cumulative_bytes = bytes_before if rule.may_overflow else bytes_before + size
    gauges: dict[str, dict[str, Column]] = {
        "bytes": {"level": cumulative_bytes, "limit": byte_limit, "ceiling": byte_limit}
    }
    if rule.max_age_seconds is not None:
        max_age = rule.max_age_seconds * _MICROS_PER_SECOND
        latest_time = F.coalesce("_latest_before", time_micros)
        gauges["age"] = {
            "level": time_micros,
            "limit": time_micros + max_age,
            "ceiling": latest_time + max_age,
        }
    force_roll = F.lit(False)
    if rule.max_idle_seconds is not None:
        previous_time = F.coalesce(
            F.lag(time_micros).over(block_window), "_clock_before", time_micros
        )
        force_roll = (
            time_micros - previous_time >= rule.max_idle_seconds * _MICROS_PER_SECOND
        )

    df = sorted_df.join(prefix_aggs_df, _BLOCK_KEYS).withColumnsRenamed(
        {"_group": "group", "_block": "block"}
    )
    gauges_df = df.repartitionById(n_blocks, "block").select(
        "group",
        "block",
        F.col("_position").alias("unit"),
        F.col("_position").alias("position"),
        F.expr("1L AS n_opened"),
        force_roll.alias("forced"),
        *(
            value.alias(f"{field}_{name}")
            for name, gauge in gauges.items()
            for field, value in gauge.items()
        ),
    )
    return gauges_df, list(gauges)


def _compute_block_entries(
    df: DataFrame, gauges: list[str], n_blocks: int, block_rows: int
) -> DataFrame:
    """Return the entry point of each block (`unit`) and the number of segments started before it."""
    by_block = df.groupBy("group", "block")
    summaries_df = materialize(
        by_block.applyInPandas(lambda pdf: summarise_block(pdf, gauges), df.schema)
    )
    max_summary_rows = (
        summaries_df.groupBy("group", "block").count().agg(F.max("count")).first()[0]
    )
    fan_in = max(block_rows // max_summary_rows, 2)
    n_parents = math.ceil(n_blocks / fan_in)
    parent_df = summaries_df.withColumns(
        {"unit": F.expr("bigint(block)"), "block": F.expr(f"int(block div {fan_in})")}
    )
    if n_parents == 1:
        return parent_df.groupBy("group").applyInPandas(
            lambda pdf: walk_block(pdf, gauges), _ENTRY_SCHEMA
        )

    parent_df = parent_df.repartition(n_blocks, "group", "block")
    entries_df = _compute_block_entries(
        parent_df, gauges, n_parents, block_rows
    ).withColumn("unit", F.expr("int(unit)"))
    cogrouped = parent_df.groupBy("group", "block").cogroup(
        entries_df.groupBy("group", "unit")
    )
    return cogrouped.applyInPandas(
        lambda pdf, start: walk_block(
            pdf, gauges, start["entry"][0], start["opened_before"][0]
        ),
        _ENTRY_SCHEMA,
    )

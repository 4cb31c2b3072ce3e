"""Skew-resistant running aggregates and exact medians for groups of any size.

A window over a whole group runs in one task, which a hot topic partition or device would overload.
Instead, each group is split into a hierarchy of blocks by the high bits of its sort key. Windows
run only within a block, and are combined with the aggregates of all preceding blocks. Regardless
of skew, no window covers more than 2**16 sort key values or 2**24 block aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate.execution import estimate_broadcast_bytes, broadcast_if_small
from tidegate.storage.scratch import materialize

_BLOCK_SHIFTS = (40, 16)


class RunningAggregate(NamedTuple):
    """An aggregate over `value`, with `combine` to merge partial results while ignoring nulls."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each aggregate over the preceding rows in the group, excluding the current row.

    The first of `order_cols` must be a 64-bit integer column with few ties per group. For a group's
    first row, sums are 0 and min/max are null. The input is scanned twice, so materialize it if it
    is expensive to compute.
    """
    block_cols = {
        f"_block{shift}": F.shiftright(order_cols[0], shift) for shift in _BLOCK_SHIFTS
    }
    scanned_df = _prefix_scan(
        df.withColumns(block_cols),
        list(keys),
        list(block_cols),
        list(order_cols),
        aggregates,
    )
    return scanned_df.select(*df.columns, *aggregates)


def _prefix_scan(
    df: DataFrame,
    keys: list[str],
    block_cols: list[str],
    order_cols: list[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*reversed(block_cols), *keys).orderBy(*order_cols)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    local_aggs = {
        name: agg.aggregate(agg.value).over(preceding_window)
        for name, agg in aggregates.items()
    }
    if not block_cols:
        return df.withColumns(local_aggs)

    block_totals = df.groupBy(*keys, *block_cols).agg(
        *(
            agg.aggregate(agg.value).alias(f"_in_{name}")
            for name, agg in aggregates.items()
        )
    )
    prefix_aggs = {
        f"_to_{name}": agg._replace(value=f"_in_{name}")
        for name, agg in aggregates.items()
    }
    block_prefixes = _prefix_scan(
        block_totals, keys, block_cols[:-1], block_cols[-1:], prefix_aggs
    )
    # A null-safe join adds no filters to its inputs, so Spark can reuse their scans across levels.
    join_key_aliases = {
        name: f"_of{len(block_cols)}_{name}" for name in keys + block_cols
    }
    joined_df = df.join(
        block_prefixes.select(*join_key_aliases, *prefix_aggs).withColumnsRenamed(
            join_key_aliases
        ),
        [F.expr(f"`{name}` <=> `{alias}`") for name, alias in join_key_aliases.items()],
    )
    return joined_df.withColumns(
        {
            name: agg.combine(F.col(f"_to_{name}"), local_aggs[name])
            for name, agg in aggregates.items()
        }
    )


def compute_lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, max_group_rows: int = 2**16
) -> DataFrame:
    """Compute `n`, `least`, `median` and `greatest` of a non-null integer column per group.

    The median is exact, using the lower of the two middle values for an even count. Keys must be
    non-null. Only groups of up to `max_group_rows` rows are collected and sorted as a single array.
    """
    keys = list(keys)
    df = materialize(df.select(*keys, value_col))
    summary_aggs = [
        F.count("*").alias("n"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    ]
    large_groups = materialize(
        df.groupBy(keys).agg(*summary_aggs).filter(f"n > {max_group_rows}")
    )
    large_groups_bytes = (
        large_groups.agg(F.sum(estimate_broadcast_bytes(large_groups.schema))).first()[
            0
        ]
        or 0
    )
    large_groups = broadcast_if_small(large_groups, large_groups_bytes)
    lower_median = F.get(
        F.sort_array(F.collect_list(value_col)), F.expr("int((count(*) - 1) div 2)")
    )
    medians_df = (
        df.join(large_groups, keys, "left_anti")
        .groupBy(keys)
        .agg(*summary_aggs, lower_median.alias("median"))
    )
    if large_groups_bytes:
        value_counts = materialize(
            df.join(large_groups, keys)
            .groupBy(*large_groups.columns, value_col)
            .count()
        )
        ranked_df = with_running_aggregates(
            value_counts, keys, [value_col], below=running_sum("count")
        )
        large_group_medians = ranked_df.filter(
            "(n - 1) div 2 BETWEEN below AND below + count - 1"
        )
        medians_df = medians_df.union(
            large_group_medians.select(*large_groups.columns, value_col)
        )
    return medians_df.select(*keys, "n", "least", "median", "greatest")

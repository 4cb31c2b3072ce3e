"""Bucket files by key hash range so that key lookups can skip most files.

A file's name encodes its range as the length and value of a hash prefix. Writes use more prefix
bits as a partition grows, and files with different prefix lengths can coexist. A file with no
range in its name, such as compaction output, may contain any key.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.execution import parallelism
from tidegate.storage.scratch import file_writer, get_scratch_id
from tidegate.storage.table import PartitionedTable

_SLOT_BITS = 14

# Spark appends the write task's ID after the tag. The low bits of that ID are the range index.
_KEY_RANGE_PATTERN = re.compile(r"-keybits(\d+)-(\d+)-")


def key_slot(key_column: str) -> Column:
    """Return the key's hash slot, i.e. the narrowest hash range that contains it."""
    return F.shiftrightunsigned(F.xxhash64(key_column), 64 - _SLOT_BITS).cast("int")


def may_contain_slots(file_name: str, sorted_slots: Sequence[int]) -> bool:
    """Return whether the file's hash range includes any of the given slots."""
    bits, task_id = (
        map(int, match.groups())
        if (match := _KEY_RANGE_PATTERN.search(file_name))
        else (0, 0)
    )
    start, end = ((task_id % 2**bits + step) << (_SLOT_BITS - bits) for step in (0, 1))
    return bisect_left(sorted_slots, start) < bisect_left(sorted_slots, end)


def stage_by_key(
    table: PartitionedTable,
    df: DataFrame,
    key_column: str,
    partition_bytes: Mapping[str, int],
) -> str:
    """Write rows to a new staging directory, bucketed by key hash range, and return its path.

    Ranges are sized to split the largest partition in `partition_bytes` into target-sized files.
    """
    n_files = max(partition_bytes.values(), default=0) / table.target_bytes
    bits = min(math.ceil(math.log2(max(n_files, 1))), _SLOT_BITS)
    n_tasks = max(
        parallelism(table.spark), sum(partition_bytes.values()) // table.target_bytes
    )
    n_task_groups = math.ceil(n_tasks / 2**bits)
    task_group = F.pmod(F.hash(*table.keys), F.lit(n_task_groups))
    task_id = F.shiftleft(task_group, bits) + F.shiftright(
        key_slot(key_column), _SLOT_BITS - bits
    )
    repartitioned_df = df.select(table.schema.names).repartitionById(
        n_task_groups << bits, task_id
    )
    staging_dir = table.scratch.new_path("rows")
    file_writer(
        repartitioned_df, f"{get_scratch_id(staging_dir)}-keybits{bits}"
    ).partitionBy(*table.keys).parquet(staging_dir)
    return staging_dir

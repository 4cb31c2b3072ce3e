"""Write partitions of any size as Parquet files near a target size.

A small partition is written by one task as a single file. A large partition is split across one
task per output file, so skewed partitions are written in parallel and no task writes much more than
one file's worth of rows.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from tidegate.execution import create_lookup_df, parallelism
from tidegate.storage.files import run_concurrently, escape_glob
from tidegate.storage.partitions import (
    key_fields,
    get_row_partition,
    parse_partition_name,
    read_partitions,
)
from tidegate.storage.scratch import ScratchSpace, file_writer, get_scratch_id

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# Plan files below the target size so that small estimation errors do not force a rewrite.
_TARGET_FILL_RATIO = 0.85
_SAMPLE_BYTES = 32 * 2**20
_MAX_RESIZE_RETRIES = 2
# This lower bound limits how much data a bad estimate can assign to a single task.
_MIN_COMPRESSION_RATIO = 1 / 32
# Small partitions are hashed into tasks of about this size to keep task waves balanced.
_SHARED_TASK_BYTES = 16 * 2**20


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's unencoded size, an upper bound on its size in a Parquet file."""
    lengths = [
        f"coalesce(octet_length(`{field.name}`), 0)"
        for field in schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    return F.expr(" + ".join([f"{8 * len(schema)}L", *lengths]))


def is_small_file(n_bytes: int, target_bytes: int) -> bool:
    """Return whether a file is small enough to be worth compacting."""
    return 2 * n_bytes < target_bytes


def is_well_sized(file_sizes: Collection[int], target_bytes: int) -> bool:
    """Return whether no file exceeds the target size and at most one is small."""
    n_small = sum(is_small_file(size, target_bytes) for size in file_sizes)
    return n_small <= 1 and all(size <= target_bytes for size in file_sizes)


class SizedWriter:
    """Writes DataFrames to new partitioned folders in a scratch space.

    The compression ratio is first estimated from a sample, then updated from each write.
    """

    def __init__(self, scratch: ScratchSpace, keys: Sequence[str], target_bytes: int):
        if target_bytes <= 0:
            raise ValueError("the target file size must be positive")
        self.scratch = scratch
        self.keys = list(keys)
        self.target_bytes = target_bytes
        self._ratio: float | None = None

    def write(
        self,
        df: DataFrame,
        *,
        raw_bytes: Mapping[str, int] | int | None = None,
        stored_bytes: Mapping[str, int] | None = None,
    ) -> str:
        """Write a DataFrame and return the output folder. File names include the folder's ID.

        `raw_bytes` is the unencoded size of new rows, per partition or in total. `stored_bytes`
        is the on-disk size of rows read from existing Parquet files. The data is only scanned for
        its size if these are not enough to determine each partition's file count.
        """
        raw_sizes = self._raw_by_partition(df, raw_bytes, stored_bytes)
        stored_sizes = Counter(stored_bytes)
        large_partitions = [
            name
            for name, size in (Counter(raw_sizes) + stored_sizes).items()
            if size > self.target_bytes
        ]
        large_raw_partitions = [
            name for name, size in raw_sizes.items() if size > self.target_bytes
        ]
        if large_raw_partitions and self._ratio is None:
            self._ratio = self._trial_ratio(df, raw_sizes)
        estimated_sizes = (
            Counter(
                {name: size * (self._ratio or 1) for name, size in raw_sizes.items()}
            )
            + stored_sizes
        )

        folder = self.scratch.new_path("rows")
        self._writer(self._deal_out(df, estimated_sizes), folder).parquet(folder)
        file_sizes = self._files_of(folder, large_partitions)
        if large_raw_partitions:
            encoded_bytes = sum(
                sum(file_sizes[name].values()) - stored_sizes[name]
                for name in large_raw_partitions
            )
            self._ratio = _compression_ratio(
                encoded_bytes, sum(raw_sizes[name] for name in large_raw_partitions)
            )
        self._even_out(df, folder, file_sizes)
        return folder

    def _even_out(
        self, df: DataFrame, folder: str, file_sizes: Mapping[str, dict[str, int]]
    ) -> None:
        """Rewrite the partitions in `folder` whose files missed the target size."""
        unbalanced_partitions = self._uneven(file_sizes)
        for _ in range(_MAX_RESIZE_RETRIES):
            if not unbalanced_partitions:
                return
            written_df = read_partitions(
                df.sparkSession, folder, df.schema, unbalanced_partitions
            )
            writer = self._writer(
                self._recut(written_df, unbalanced_partitions), folder
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                folder, "overwrite"
            )
            unbalanced_partitions = self._uneven(
                self._files_of(folder, unbalanced_partitions)
            )
        # Only warn: the data is complete, and the target may be unreachable (e.g. an oversized row).
        for partition, sizes in unbalanced_partitions.items():
            size_stats = min(sizes.values()), max(sizes.values()), self.target_bytes
            log.warning(
                "%s has files of %d to %d bytes for a target of %d",
                partition,
                *size_stats,
            )

    def _uneven(
        self, file_sizes: Mapping[str, dict[str, int]]
    ) -> dict[str, dict[str, int]]:
        return {
            partition: sizes
            for partition, sizes in file_sizes.items()
            if not is_well_sized(sizes.values(), self.target_bytes)
        }

    def _files_of(
        self, folder: str, partitions: Collection[str]
    ) -> dict[str, dict[str, int]]:
        return run_concurrently(
            lambda name: self.scratch.data_files(f"{folder}/{name}"), partitions
        )

    def _writer(self, df: DataFrame, folder: str) -> DataFrameWriter:
        return file_writer(df, get_scratch_id(folder)).partitionBy(*self.keys)

    def _file_count(self, n_bytes: float) -> int:
        if n_bytes <= self.target_bytes:
            return 1
        return math.ceil(n_bytes / (self.target_bytes * _TARGET_FILL_RATIO))

    def _raw_by_partition(
        self,
        df: DataFrame,
        raw_bytes: Mapping[str, int] | int | None,
        stored_bytes: Mapping[str, int] | None,
    ) -> Mapping[str, int]:
        if isinstance(raw_bytes, Mapping):
            return raw_bytes
        has_no_new_rows = raw_bytes is None and stored_bytes is not None
        fits_one_file = raw_bytes is not None and raw_bytes <= self.target_bytes
        if has_no_new_rows or fits_one_file:
            return {}
        total_bytes = F.sum(estimate_row_bytes(df.drop(*self.keys).schema))
        size_rows = df.groupBy(*self.keys).agg(total_bytes).collect()
        return {get_row_partition(row, self.keys): row[-1] for row in size_rows}

    def _trial_ratio(self, df: DataFrame, raw_sizes: Mapping[str, int]) -> float:
        """Estimate the compression ratio by writing a sample of the largest partition."""
        largest_partition = max(raw_sizes, key=raw_sizes.get)
        for key, value in parse_partition_name(largest_partition).items():
            df = df.filter(F.col(key).eqNullSafe(value))
        fraction = min(self.target_bytes, _SAMPLE_BYTES) / raw_sizes[largest_partition]
        sample_df = df.drop(*self.keys).sample(fraction, seed=0).repartition(1)
        folder = self.scratch.new_path("trial")
        file_writer(sample_df).parquet(folder)
        encoded_bytes = sum(self.scratch.data_files(folder).values())
        written_df = df.sparkSession.read.schema(sample_df.schema).parquet(
            escape_glob(folder)
        )
        raw_bytes = written_df.agg(F.sum(estimate_row_bytes(sample_df.schema))).first()[
            0
        ]
        self.scratch.discard(folder)
        return _compression_ratio(encoded_bytes, raw_bytes)

    def _deal_out(
        self, df: DataFrame, estimated_sizes: Mapping[str, float]
    ) -> DataFrame:
        """Salt large partitions across one task per file, and hash the rest into shared tasks."""
        plan = []
        n_dedicated_tasks = 0
        small_partition_bytes = 0.0
        for partition, n_bytes in estimated_sizes.items():
            if (n_files := self._file_count(n_bytes)) > 1:
                plan.append((partition, n_dedicated_tasks, n_files))
                n_dedicated_tasks += n_files
            else:
                small_partition_bytes += n_bytes
        n_desired_tasks = min(
            math.ceil(small_partition_bytes / _SHARED_TASK_BYTES),
            2 * len(estimated_sizes),
        )
        n_shared_tasks = max(parallelism(df.sparkSession), n_desired_tasks)
        if not plan:
            return df.repartition(n_shared_tasks, *self.keys)

        # The input partition ID spreads out duplicate rows and is stable across task retries.
        salt = F.xxhash64(*df.columns, F.spark_partition_id())
        dedicated_task_id = F.col("__first_task") + F.pmod("__spread", "__n_files")
        shared_task_id = n_dedicated_tasks + F.pmod(
            F.hash(*self.keys), F.lit(n_shared_tasks)
        )
        planned_df = self._join_plan(
            df.withColumn("__spread", salt), plan, "__first_task int, __n_files int"
        )
        task_id = F.coalesce(dedicated_task_id, shared_task_id)
        return _repartition_by_task(
            planned_df, df.columns, task_id, n_dedicated_tasks + n_shared_tasks
        )

    def _recut(
        self, written_df: DataFrame, file_sizes: Mapping[str, Mapping[str, int]]
    ) -> DataFrame:
        """Repartition each partition into equal, contiguous byte ranges using actual file sizes."""
        plan, n_tasks = [], 0
        for partition, sizes in file_sizes.items():
            n_bytes = sum(sizes.values())
            start = float(n_tasks)
            n_files = self._file_count(n_bytes)
            for name, size in sizes.items():
                plan.append((partition, name, start, size * n_files / n_bytes))
                start += size * n_files / n_bytes
            n_tasks += n_files

        indexed_df = written_df.selectExpr(
            "*", "_metadata.file_name AS __file", "_metadata.row_index AS __row"
        )
        planned_df = self._join_plan(
            indexed_df, plan, "__file string, __start double, __width double"
        )
        file_window = Window.partitionBy("__start")
        row_bytes = estimate_row_bytes(written_df.drop(*self.keys).schema)
        row_midpoint = (
            F.sum(row_bytes).over(file_window.orderBy("__row")) - row_bytes / 2
        )
        task_id = F.floor(
            F.col("__start")
            + F.col("__width") * row_midpoint / F.sum(row_bytes).over(file_window)
        )
        return _repartition_by_task(planned_df, written_df.columns, task_id, n_tasks)

    def _join_plan(
        self, df: DataFrame, plan: Sequence[tuple], columns_ddl: str
    ) -> DataFrame:
        """Left join `df` with the plan's `(partition, *values)` tuples on all common columns."""
        schema = StructType([*key_fields(self.keys), *StructType.fromDDL(columns_ddl)])
        entries = [
            (*parse_partition_name(name).values(), *values) for name, *values in plan
        ]
        lookup_df = create_lookup_df(df.sparkSession, entries, schema)
        join_keys = [name for name in schema.names if name in df.columns]
        joined_df = df.join(
            lookup_df,
            [df[name].eqNullSafe(lookup_df[name]) for name in join_keys],
            "left",
        )
        return joined_df.drop(*(lookup_df[name] for name in join_keys))


def _compression_ratio(encoded_bytes: int, raw_bytes: int | None) -> float:
    return (
        min(max(encoded_bytes / raw_bytes, _MIN_COMPRESSION_RATIO), 1)
        if raw_bytes
        else 1
    )


def _repartition_by_task(
    df: DataFrame, columns: Sequence[str], task_id: Column, n_tasks: int
) -> DataFrame:
    assigned_df = df.select(*columns, task_id.cast("int").alias("__task"))
    return assigned_df.repartitionById(n_tasks, "__task").drop("__task")

"""A Parquet sink that routes records to bucket folders based on their content."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.functions.folder_names import MAX_KEY_LENGTH, encode_folder_name
from tidegate.functions.paths import (
    get_file_name,
    get_parent_folder,
    parse_partition_values,
)
from tidegate.storage.files import run_concurrently
from tidegate.storage.ledger import Plan
from tidegate.storage.partitions import (
    NULL_PARTITION_VALUE,
    list_partitions,
    load_folders,
    partition_name,
    parse_partition_name,
)
from tidegate.storage.replacement import RETIRED_FOLDER, replace_files
from tidegate.storage.scratch import ScratchSpace, get_scratch_id
from tidegate.storage.sized_writer import TARGET_FILE_BYTES, SizedWriter, is_small_file
from tidegate.storage.table import StoredFiles
from tidegate.streaming.sink import Batch, Sink

# Each entry defines one folder level, in order: `<key>=<expression value for the record>`.
BucketSpec = Mapping[str, Column]

_KEY_PATTERN = re.compile(rf"[A-Za-z][A-Za-z0-9_]{{0,{MAX_KEY_LENGTH - 1}}}")


def bucket_by_name() -> BucketSpec:
    """Return the default bucket spec, which writes to `name=<name>`."""
    return {"name": F.col("name")}


class BucketSink(Sink):
    """Writes each record's `columns` to the bucket folder under `path` determined by `rule`.

    Files retain all their columns, so values never need to be parsed from folder names. Bucket
    values cannot escape `path`. Each batch adds at most one small file per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        state_path: str,
        *,
        rule: BucketSpec | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
    ):
        super().__init__(spark, state_path)
        rule = rule or bucket_by_name()
        if invalid_keys := [key for key in rule if not _KEY_PATTERN.fullmatch(key)]:
            raise ValueError(f"{invalid_keys[0]!r} cannot be the key of a folder")
        self._scratch = ScratchSpace(spark, f"{path}/_staging")
        self.path = self._scratch.qualified(path)
        self.columns = columns
        self._keys = list(rule)
        # Stage with synthetic partition columns, since Spark omits partition columns from files.
        self._levels = {
            f"bucket_level{depth}": encode_folder_name(value.cast("string"))
            for depth, value in enumerate(rule.values())
        }
        self._scratch.make_folder(self.path)
        self._writer = SizedWriter(self._scratch, list(self._levels), target_bytes)

    def read(self, paths: Iterable[str] = ("",)) -> DataFrame:
        """Read all records, or those at the given relative paths, with a `bucket` column."""
        return self._with_bucket(
            self.spark.read.format("parquet").schema(self.columns), paths
        )

    def files(self) -> DataFrame:
        """Return the `bucket`, `file` name and `length` of each data file, as listed by Spark."""
        files_df = self._with_bucket(self.spark.read.format("binaryFile"), [""])
        return files_df.select("bucket", get_file_name("path").alias("file"), "length")

    def retired_bytes(self) -> int:
        """Return the total size of replaced files retained in the output's hidden folder."""
        return self._scratch.total_bytes(f"{self.path}/{RETIRED_FOLDER}")

    def recover(self) -> int:
        """Complete any interrupted commit and return the last batch ID, or -1 if there is none."""
        last_plan = self._ledger.recover()
        return last_plan["batch_id"] if last_plan else -1

    def replace(self, files: StoredFiles, df: DataFrame) -> None:
        """Replace `files` with the rows of `df`, routed by `bucket`. The job must be stopped."""
        batch_id = self.recover()
        bytes_by_bucket = {
            bucket: sum(sizes.values()) for bucket, sizes in files.items()
        }
        replaced = {bucket: sorted(sizes) for bucket, sizes in files.items()}
        self._commit(
            batch_id,
            {"folder": self._stage_stored(df, bytes_by_bucket), "replaced": replaced},
        )

    def compact(self, files_per_commit: int = 100_000) -> list[str]:
        """Compact the small files in each bucket that has more than one, and return those buckets.

        Call this between batches or while the job is stopped. Each commit covers whole buckets
        with a total of roughly `files_per_commit` small files.
        """
        batch_id = self.recover()
        small_files_df = self.files().filter(
            2 * F.col("length") < self._writer.target_bytes
        )
        bucket_stats_df = small_files_df.groupBy("bucket").agg(
            F.count("*").alias("n"), F.sum("length").alias("size")
        )
        candidates = sorted(bucket_stats_df.filter("n > 1").collect())
        commits: dict[int, dict[str, int]] = defaultdict(dict)
        for stats, file_offset in zip(
            candidates, accumulate((row.n for row in candidates), initial=0)
        ):
            commits[file_offset // files_per_commit][stats.bucket] = stats.size
        for bytes_by_bucket in commits.values():
            self._commit(batch_id, self._stage_merged(bytes_by_bucket))
        return [stats.bucket for stats in candidates]

    def _stage_merged(self, small_file_bytes: Mapping[str, int]) -> Plan:
        is_in_small_file = 2 * F.col("_metadata.file_size") < self._writer.target_bytes
        df = self.read(small_file_bytes).filter(is_in_small_file)
        return {"folder": self._stage_stored(df, small_file_bytes), "merged": True}

    def _stage_stored(self, df: DataFrame, bytes_by_bucket: Mapping[str, int]) -> str:
        """Stage existing rows for their original `bucket`, given the source files' sizes."""
        levels = dict(
            zip(
                self._levels,
                parse_partition_values("bucket", self._keys).values(),
                strict=True,
            )
        )
        sizes = {
            self._staged_name(bucket): size for bucket, size in bytes_by_bucket.items()
        }
        return self._writer.write(
            df.withColumns(levels).drop("bucket"), stored_bytes=sizes
        )

    def _with_bucket(self, reader: DataFrameReader, paths: Iterable[str]) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        df = load_folders(self.spark, reader, (f"{self.path}/{path}" for path in paths))
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self._keys) - 1
        )
        # The path is a URI, which escapes only the percent signs in an encoded folder name.
        bucket = F.replace(get_parent_folder(relative_path), F.lit("%25"), F.lit("%"))
        return df.select(bucket.alias("bucket"), "*")

    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        df = batch.rows.withColumns(self._levels).select(
            *self.columns.names, *self._levels
        )
        return {
            "folder": self._writer.write(df, raw_bytes=batch.n_bytes),
            "merged": False,
        }

    def _publish(self, plan: Plan) -> None:
        def publish_partition(partition: str) -> None:
            source = f"{plan['folder']}/{partition}"
            bucket = self._bucket_name(partition)
            if plan["merged"]:
                self._replace_small_files(
                    source, bucket, get_scratch_id(plan["folder"])
                )
            else:
                self._scratch.move_data(source, f"{self.path}/{bucket}")

        def replace_bucket_files(bucket: str) -> None:
            source = f"{plan['folder']}/{self._staged_name(bucket)}"
            files = self._scratch.data_files(f"{self.path}/{bucket}").keys()
            old_files = files & plan["replaced"][bucket]
            replace_files(
                self._scratch,
                source,
                self.path,
                bucket,
                old_files,
                are_all=old_files == files,
            )

        if "replaced" in plan:
            run_concurrently(replace_bucket_files, plan["replaced"])
        else:
            run_concurrently(
                publish_partition,
                list_partitions(self._scratch, plan["folder"], list(self._levels)),
            )

    def _replace_small_files(self, source: str, bucket: str, change_id: str) -> None:
        """Replace a bucket's small files with the compacted output.

        No batch runs between planning and completing a commit, so every small file that this
        change did not write was included in the compaction.
        """
        files = self._scratch.data_files(f"{self.path}/{bucket}")
        target_bytes = self._writer.target_bytes
        old_files = [
            name
            for name in files
            if is_small_file(files[name], target_bytes) and change_id not in name
        ]
        replace_files(
            self._scratch,
            source,
            self.path,
            bucket,
            old_files,
            are_all=len(old_files) == len(files),
        )

    def _tidy(self, plan: Plan) -> None:
        self._scratch.discard(plan["folder"])

    def _bucket_name(self, staged_partition: str) -> str:
        pairs = zip(
            self._keys, parse_partition_name(staged_partition).values(), strict=True
        )
        return "/".join(
            f"{key}={value or NULL_PARTITION_VALUE}" for key, value in pairs
        )

    def _staged_name(self, bucket: str) -> str:
        encoded_values = [level.partition("=")[2] for level in bucket.split("/")]
        return partition_name(list(self._levels), encoded_values)

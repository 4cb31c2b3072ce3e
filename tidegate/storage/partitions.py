"""Partition folders. A partition is named by its relative folder: `logday=2024-10-27/h=21`."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tidegate.execution import default_setting, create_local_df
from tidegate.storage.files import FileSystem, run_concurrently, escape_glob

# Spark and Hive's placeholder for null partition values, and the characters they escape in paths.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SPECIAL_CHAR_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"%([0-9A-Fa-f]{2})")

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def partition_name(keys: Sequence[str], values: Sequence[str | None]) -> str:
    """Return the relative path that Spark uses for the given partition values."""
    return "/".join(
        f"{key}={_escape(value)}" for key, value in zip(keys, values, strict=True)
    )


def get_row_partition(row: Row, keys: Sequence[str]) -> str:
    """Return the partition name for a collected row."""
    return partition_name(keys, [row[key] for key in keys])


def sum_by_partition(
    rows: Iterable[Row], keys: Sequence[str], column: str
) -> Counter[str]:
    """Sum a column of collected rows by partition."""
    totals: Counter[str] = Counter()
    for row in rows:
        totals[get_row_partition(row, keys)] += row[column]
    return totals


def parse_partition_name(name: str) -> dict[str, str | None]:
    """Parse a partition name into a mapping of partition keys to values."""
    pairs = (segment.split("=", 1) for segment in name.split("/"))
    return {key: _unescape(value) for key, value in pairs}


def _escape(value: str | None) -> str:
    return (
        _SPECIAL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        if value
        else NULL_PARTITION_VALUE
    )


def _unescape(text: str) -> str | None:
    return (
        None
        if text == NULL_PARTITION_VALUE
        else _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    )


def key_fields(keys: Sequence[str]) -> list[StructField]:
    """Return partition columns as string fields, so that `05` is not read back as the number 5."""
    return [StructField(key, StringType()) for key in keys]


def collect_partitions(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the sorted, distinct partition names in a DataFrame."""
    return sorted(
        get_row_partition(row, keys) for row in df.select(*keys).distinct().collect()
    )


def list_partitions(
    fs: FileSystem, root: str, keys: Sequence[str], among: Iterable[str] | None = None
) -> list[str]:
    """List the partitions under `root`, optionally restricted to those in `among`."""
    allowed_prefixes = (
        None
        if among is None
        else {folder for name in among for folder in _path_prefixes(name)}
    )
    folders = [""]
    for key in keys:
        listings = run_concurrently(
            lambda parent: fs.names(f"{root}/{parent}"), folders
        )
        folders = [
            f"{parent}/{name}".lstrip("/")
            for parent, names in listings.items()
            for name in names
            if name.startswith(f"{key}=")
        ]
        folders = (
            folders
            if allowed_prefixes is None
            else [folder for folder in folders if folder in allowed_prefixes]
        )
    return sorted(folders)


def move_partitions(
    fs: FileSystem,
    source: str,
    target: str,
    partitions: Iterable[str],
    staying: Iterable[str],
) -> None:
    """Move partitions from `source` to `target`, keeping existing data. Safe to retry after a crash.

    A parent folder, such as a day or hour, is moved in a single rename if it does not exist in
    `target` and contains none of the partitions in `staying`.
    """
    excluded_prefixes = {folder for name in staying for folder in _path_prefixes(name)}

    @cache
    def can_rename_folder(folder: str) -> bool:
        return folder not in excluded_prefixes and not fs.exists(f"{target}/{folder}")

    folders = {
        next(filter(can_rename_folder, _path_prefixes(name)[:-1]), name)
        for name in partitions
    }
    run_concurrently(
        lambda folder: fs.move_data(f"{source}/{folder}", f"{target}/{folder}"), folders
    )


def _path_prefixes(partition: str) -> list[str]:
    """Return each prefix of a partition path, from the top-level folder to the full path."""
    return list(accumulate(partition.split("/"), "{}/{}".format))


def load_folders(
    spark: SparkSession, reader: DataFrameReader, folders: Iterable[str]
) -> DataFrame:
    """Load folders with `reader`, using one listing task per core instead of one per folder."""
    with default_setting(
        spark, _LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism
    ):
        return reader.load([escape_glob(folder) for folder in folders])


def read_partitions(
    spark: SparkSession,
    root: str,
    schema: StructType,
    partitions: Collection[str],
    file_metadata: Iterable[StructField] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Read the given partitions under `root` without listing or opening any other folder."""
    if not partitions:
        return create_local_df(spark, [], StructType([*schema, *file_metadata]))
    reader = spark.read.format(file_format).schema(schema).option("basePath", root)
    df = load_folders(
        spark, reader, (f"{root}/{partition}" for partition in partitions)
    )
    return df.select(
        *schema.names, *(f"_metadata.{field.name}" for field in file_metadata)
    )

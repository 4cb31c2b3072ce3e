"""Spark execution helpers for concurrency, caching and broadcast lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 32 * 2**20

# Hash table overhead per row and per field, excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 32, 8

_COALESCE_CACHED_PARTITIONS_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def cores(spark: SparkSession) -> int:
    """Return the application's core count, including executors that may not have started yet."""
    conf_keys = ("spark.executor.instances", "spark.dynamicAllocation.maxExecutors")
    n_executors = max(int(spark.conf.get(name, "0")) for name in conf_keys)
    configured_cores = n_executors * int(spark.conf.get("spark.executor.cores", "1"))
    return max(spark.sparkContext.defaultParallelism, configured_cores)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for a small stage, capped at the currently available cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps to finish before returning or raising. The steps inherit the caller's job
    group, so stopping a query also cancels them.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, preserving lineage to recompute lost partitions.

    Uses DISK_ONLY because an in-memory partition cannot be evicted while a task is reading it,
    and a large one leaves that task no execution memory to aggregate or sort.
    """
    with default_setting(df.sparkSession, _COALESCE_CACHED_PARTITIONS_CONF, "true"):
        df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value unless the user has already set it."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory metadata without using Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a lookup table with `create_local_df`, adding a broadcast hint if it is small."""
    string_values = (value for row in rows for value in row if isinstance(value, str))
    n_bytes = sum(_ROW_BYTES + _FIELD_BYTES * len(row) for row in rows)
    n_bytes += sum(len(text.encode()) for text in string_values)
    return broadcast_if_small(create_local_df(spark, rows, schema), n_bytes)


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small DataFrame; return a large one as is for a shuffle join.

    If `n_bytes` is omitted, an extra scan computes it by summing `estimate_broadcast_bytes`.
    """
    if n_bytes is None:
        n_bytes = df.agg(F.sum(estimate_broadcast_bytes(df.schema))).first()[0] or 0
    return F.broadcast(df) if fits_broadcast(n_bytes) else df


def fits_broadcast(n_bytes: int) -> bool:
    return n_bytes <= MAX_BROADCAST_BYTES


def estimate_broadcast_bytes(schema: StructType) -> Column:
    """Estimate the in-memory broadcast size of the schema's columns, in bytes per row."""
    sizes = (
        _estimate_value_bytes(column(field.name), field.dataType) for field in schema
    )
    return sum(sizes, F.lit(_ROW_BYTES).cast("long"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        field_sizes = (
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
        return sum(field_sizes, F.lit(_FIELD_BYTES))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return (F.coalesce(F.array_size(value), F.lit(0)) + 1) * _FIELD_BYTES
    if isinstance(kind, ArrayType | MapType):
        return _estimate_value_bytes(value.cast("string"), StringType())
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + _FIELD_BYTES
    return F.lit(_FIELD_BYTES)


def column(name: str) -> Column:
    """Return a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, which would
    parse each payload several times. Referencing the nondeterministic `spark_partition_id()`
    prevents this.
    """
    return df.withColumn(name, F.when(F.expr("spark_partition_id() >= 0"), value))

"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import (
    estimate_broadcast_bytes,
    column,
    cores,
    default_setting,
    fits_broadcast,
)
from tidegate.storage.scratch import Workspace, unique_id

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default Spark sends Python 64 MiB Arrow batches, which both processes hold off-heap.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "4m"

# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
_ROW_NUMBER_BITS = 33


@contextmanager
def steps(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace for an operator's intermediate tables and delete it on exit.

    Each step materializes its output, so its shuffle files are cleaned up as soon as it finishes.
    """
    set_default_batch_size(spark)
    with Workspace(spark, label) as workspace, default_setting(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        yield workspace


def set_default_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size if unset. It is not restored, because results are lazy."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, _SMALL_BATCH)


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Identical rows share it."""
    return F.struct(
        column(id_column).alias("id"),
        F.hash(text_or_empty(text_column)).alias("text_hash"),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as rules or weights, embedded in the query plan as literals."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def left_join_lookup(
    df: DataFrame,
    key: Column | str,
    lookup_df: DataFrame,
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Left-join a materialized lookup table on its unique first column, replacing same-named columns.

    Small lookup tables are broadcast. If the join key may be skewed, set `spread_by` to a column
    that varies within a key. Non-broadcast joins are then salted, and each lookup row is replicated
    only to the salts in use.
    """
    join_key = unique_id()
    salt = unique_id()
    value_columns = lookup_df.columns[1:]
    keyed_df = df.withColumn(join_key, F.col(key) if isinstance(key, str) else key)
    join_columns = [join_key]
    lookup_df = lookup_df.toDF(join_key, *value_columns)
    if fits_broadcast(
        lookup_df.agg(F.sum(estimate_broadcast_bytes(lookup_df.schema))).first()[0] or 0
    ):
        lookup_df = F.broadcast(lookup_df)
    elif spread_by is not None:
        n_salts = F.lit(4 * cores(df.sparkSession))
        keyed_df = keyed_df.withColumn(salt, F.pmod(F.hash(spread_by), n_salts))
        join_columns = [join_key, salt]
        lookup_df = keyed_df.select(join_columns).distinct().join(lookup_df, join_key)
    return (
        keyed_df.drop(*value_columns)
        .join(lookup_df, join_columns, "left")
        .drop(*join_columns)
    )


def apply_with_passthrough(
    df: DataFrame,
    input_columns: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `operator` and return the original columns. It can modify only `input_columns`."""
    aliases = [name if name in input_columns else unique_id() for name in df.columns]
    return operator(df.toDF(*aliases)).select(*map(column, aliases)).toDF(*df.columns)


def with_rank(
    workspace: Workspace, df: DataFrame, *sort_keys: Column | str
) -> DataFrame:
    """Add `rank`, a global 0-based row number, using a single range-partitioned sort."""
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered_df = workspace.materialize(
        sorted_df.withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", _ROW_NUMBER_BITS).cast("int")
    row_counts = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    rank_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return numbered_df.withColumn(
        "rank", rank_offset + F.col("rank") % 2**_ROW_NUMBER_BITS
    )

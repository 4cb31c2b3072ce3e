"""Offset and load metrics for topics and sharded streams. Payloads are never parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.clock import HOUR, period_start
from tidegate.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tidegate.storage.scratch import materialize

TOPIC_PARTITION_KEYS = ["topic", "topic_partition"]

_OFFSET_BLOCK_BITS = 12


def get_resume_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer group's resume offset per topic partition, or null if it was cleared.

    Uses the latest commit, breaking ties by the highest offset.
    """
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("consumer_group", *TOPIC_PARTITION_KEYS).agg(
        latest_offset.alias("resume_offset")
    )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of the topics it consumes.

    `n_unread` counts the retained messages at or after the resume offset. `status` is `none` if
    there is no offset, `expired` if it precedes the oldest message, `ahead` if it is past the end
    offset, `current` if it equals the end offset, and `behind` otherwise.
    """
    resume_offsets = materialize(get_resume_offsets(commits))
    offset_blocks = materialize(_aggregate_offset_blocks(messages, resume_offsets))
    retained_ranges = offset_blocks.groupBy(*TOPIC_PARTITION_KEYS).agg(
        F.min("first_offset").alias("start_offset"),
        (F.max("last_offset") + 1).alias("end_offset"),
    )
    consumers_df = (
        resume_offsets.select("consumer_group", "topic")
        .distinct()
        .join(retained_ranges, "topic")
        .join(resume_offsets, ["consumer_group", *TOPIC_PARTITION_KEYS], "left")
        .withColumn("first_offset", F.coalesce("resume_offset", "start_offset"))
    )
    # In descending offset order, each consumer row sorts right after all of its unread blocks.
    combined_df = offset_blocks.unionByName(
        consumers_df, allowMissingColumns=True
    ).withColumn("from_end", F.bitwise_not("first_offset"))
    lag_df = with_running_aggregates(
        combined_df,
        TOPIC_PARTITION_KEYS,
        ["from_end", "consumer_group"],
        n_unread=running_sum("n_messages"),
        oldest_unread_at=running_min("first_arrival"),
    )
    resume_offset = F.col("resume_offset")
    status = (
        F.when(resume_offset.isNull(), "none")
        .when(resume_offset < F.col("start_offset"), "expired")
        .when(resume_offset > F.col("end_offset"), "ahead")
        .when(resume_offset == F.col("end_offset"), "current")
        .otherwise("behind")
    )
    return lag_df.filter("consumer_group IS NOT NULL").select(
        "consumer_group",
        *TOPIC_PARTITION_KEYS,
        "resume_offset",
        "end_offset",
        "n_unread",
        "oldest_unread_at",
        status.alias("status"),
    )


def _aggregate_offset_blocks(
    messages: DataFrame, resume_offsets: DataFrame
) -> DataFrame:
    """Aggregate messages per offset block, or per offset in blocks that contain a resume offset."""
    resume_blocks = resume_offsets.select(
        *TOPIC_PARTITION_KEYS,
        F.shiftright("resume_offset", _OFFSET_BLOCK_BITS).alias("run"),
        F.lit(1).alias("cut"),
    )
    bucketed_df = messages.withColumn(
        "run", F.shiftright("topic_offset", _OFFSET_BLOCK_BITS)
    )
    return (
        bucketed_df.join(
            resume_blocks.distinct(), [*TOPIC_PARTITION_KEYS, "run"], "left"
        )
        .groupBy(
            *TOPIC_PARTITION_KEYS,
            "run",
            (F.col("cut") * F.col("topic_offset")).alias("single"),
        )
        .agg(
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.count("*").alias("n_messages"),
            F.min("arrived_at").alias("first_arrival"),
        )
        .drop("run", "single")
    )


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each topic partition.

    Only one bitmap per 64 offsets is shuffled, and only bitmaps that may have a gap are unpacked.
    """
    bitmaps_df = messages.groupBy(
        *TOPIC_PARTITION_KEYS, F.expr("topic_offset & -64 AS base")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(topic_offset & 63))) AS bits"),
        F.max("topic_offset").alias("last"),
    )
    with_prev_offset = with_running_aggregates(
        materialize(bitmaps_df),
        TOPIC_PARTITION_KEYS,
        ["base"],
        earlier=running_max("last"),
    )
    unpack_expr = "transform(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1), bit -> base + bit)"
    gaps_df = (
        with_prev_offset.filter("earlier IS NULL OR last - earlier > bit_count(bits)")
        .withColumn("present", F.expr(unpack_expr))
        .selectExpr("*", "posexplode(present) AS (at, topic_offset)")
        .selectExpr(
            *TOPIC_PARTITION_KEYS,
            "coalesce(get(present, at - 1), earlier) AS before",
            "topic_offset",
        )
        .filter("before + 1 < topic_offset")
    )
    return messages.join(
        materialize(gaps_df), [*TOPIC_PARTITION_KEYS, "topic_offset"]
    ).select(
        *TOPIC_PARTITION_KEYS,
        F.expr("before + 1 AS first_missing"),
        F.expr("topic_offset - 1 AS last_missing"),
        F.expr("topic_offset - 1 - before AS n_missing"),
        F.col("arrived_at").alias("resumed_at"),
    )


def compute_shard_load(records: DataFrame) -> DataFrame:
    """Compute the volume, peak rate and hottest key per shard and arrival hour.

    The peak rate is the highest record count in any clock second. Ties for the hottest key are
    broken by the smallest key.
    """
    group_keys = ["shard_id", "hour_start"]
    records = records.withColumn("hour_start", period_start("arrived_at", HOUR))
    volume_df = (
        records.groupBy(*group_keys, F.unix_seconds("arrived_at"))
        .agg(F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("n_bytes"))
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("n").alias("peak_per_second"),
        )
    )
    hot_keys_df = (
        records.groupBy(*group_keys, "partition_key")
        .agg(F.count("*").alias("n"))
        .groupBy(*group_keys)
        .agg(
            F.min(F.struct(-F.col("n"), "partition_key"))["partition_key"].alias(
                "top_key"
            ),
            F.max("n").alias("top_key_records"),
        )
    )
    return volume_df.join(hot_keys_df, group_keys)

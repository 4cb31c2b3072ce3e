"""Reconstruct watermark progress and partition commits from a topic's history.

The functions take timestamped messages with `arrived_at` and `event_time`, and pre-aggregate them
by arrival minute or checkpoint. Only that series is ever sorted in a single task, and its length
depends on the topic's retention rather than its volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate.functions.clock import MINUTE, WATERMARK_DELAY_SECONDS, period_start_epoch
from tidegate.functions.time_layout import MINUTELY
from tidegate.operators.running import running_max, running_min, with_running_aggregates
from tidegate.storage.scratch import materialize

CHECKPOINT_SECONDS = 10


def _watermark(max_time: Column | str) -> Column:
    return (
        F.col(max_time) if isinstance(max_time, str) else max_time
    ) - WATERMARK_DELAY_SECONDS


def _instant(epoch_seconds: Column | str, alias: str) -> Column:
    return F.timestamp_seconds(epoch_seconds).alias(alias)


def watermark_by_minute(events_df: DataFrame) -> DataFrame:
    """Compute the watermark after each arrival minute and count messages behind the previous one."""
    counts_df = materialize(
        events_df.groupBy(
            period_start_epoch("arrived_at", MINUTE).alias("minute"),
            F.unix_seconds("event_time").alias("second"),
        ).agg(F.count("*").alias("n"))
    )
    minute_window = Window.orderBy("minute")
    watermarks_df = (
        counts_df.groupBy("minute")
        .agg(F.max("second").alias("newest"))
        .withColumn("mark", _watermark(F.max("newest").over(minute_window)))
        .withColumn("mark_before", F.lag("mark").over(minute_window))
    )
    late_count = F.when(F.col("second") < F.col("mark_before"), F.col("n")).otherwise(0)
    return (
        counts_df.join(watermarks_df, "minute")
        .groupBy("minute", "newest", "mark")
        .agg(F.sum("n").alias("n_messages"), F.sum(late_count).alias("n_behind"))
        .select(
            _instant("minute", "minute_start"),
            "n_messages",
            _instant("newest", "max_event_time"),
            _instant("mark", "watermark"),
            "n_behind",
        )
    )


def slowest_watermark_by_minute(
    events_df: DataFrame, idle_minutes: int = 5
) -> DataFrame:
    """Return each minute's minimum watermark across topic partitions, with and without idle ones.

    A partition is idle if it had no arrivals in the last `idle_minutes` clock minutes, including
    the current one. Where the two watermarks differ, an idle partition would be delaying commits.
    """
    max_times_df = materialize(
        events_df.groupBy(
            "topic_partition", period_start_epoch("arrived_at", MINUTE).alias("minute")
        ).agg(F.max(F.unix_seconds("event_time")).alias("newest"))
    )
    minutes_df = max_times_df.select("minute").distinct()
    steps_df = minutes_df.withColumn(
        "step", F.row_number().over(Window.orderBy("minute"))
    )

    # Forward-fill each partition's watermark until the next minute in which it has arrivals.
    partition_window = Window.partitionBy("topic_partition").orderBy("step")
    valid_until = F.coalesce(
        F.lead("step").over(partition_window) - 1, steps_df.agg(F.max("step")).scalar()
    )
    forward_filled_df = (
        max_times_df.join(steps_df, "minute")
        .withColumns(
            {
                "mark": _watermark(F.max("newest").over(partition_window)),
                "until": valid_until,
            }
        )
        .select(
            "topic_partition",
            "mark",
            F.col("minute").alias("last_heard"),
            F.explode(F.sequence("step", "until")).alias("step"),
        )
    )
    is_idle = F.col("minute") - F.col("last_heard") >= idle_minutes * MINUTE
    slowest = F.min(F.struct("mark", "topic_partition"))
    return (
        forward_filled_df.join(steps_df, "step")
        .groupBy(_instant("minute", "minute_start"))
        .agg(
            _instant(slowest["mark"], "watermark_all"),
            slowest["topic_partition"].alias("slowest_partition"),
            F.count_if(is_idle).alias("n_idle"),
            _instant(F.min(F.when(~is_idle, F.col("mark"))), "watermark_active"),
        )
    )


def find_late_messages(events_df: DataFrame) -> DataFrame:
    """Return messages that arrive behind their topic partition's watermark, with their lateness."""
    running_max_df = with_running_aggregates(
        materialize(events_df),
        ["topic_partition"],
        ["topic_offset"],
        newest=running_max(F.unix_seconds("event_time")),
    )
    seconds_late = _watermark("newest") - F.unix_seconds("event_time")
    return running_max_df.filter(seconds_late > 0).select(
        *events_df.columns,
        _instant(_watermark("newest"), "watermark"),
        seconds_late.alias("seconds_late"),
    )


def _group_by_checkpoint(events_df: DataFrame) -> DataFrame:
    """Aggregate messages by the first `checkpoint` after their arrival and by `minute` partition."""
    checkpoint = (
        period_start_epoch("arrived_at", CHECKPOINT_SECONDS) + CHECKPOINT_SECONDS
    )
    return materialize(
        events_df.groupBy(
            checkpoint.alias("checkpoint"),
            period_start_epoch("event_time", MINUTE).alias("minute"),
        ).agg(
            F.count("*").alias("n"), F.max(F.unix_seconds("event_time")).alias("newest")
        )
    )


def compute_minute_commits(events_df: DataFrame) -> DataFrame:
    """Return each minute partition's first commit time, row count at commit and reopen count.

    Checkpoints occur at every multiple of `CHECKPOINT_SECONDS` and cover all earlier arrivals. A
    partition is committed at the first checkpoint where it has rows and the watermark is past its end.
    """
    counts_df = _group_by_checkpoint(events_df)
    # A watermark closes all minutes before the one it falls in. Scanning in reverse time order, a
    # partition therefore closes at the earliest checkpoint among the minutes scanned so far.
    watermark_minutes_df = counts_df.select(
        period_start_epoch(F.timestamp_seconds(_watermark("newest")), MINUTE).alias(
            "minute"
        ),
        F.col("checkpoint").alias("reached_at"),
    )
    event_minutes_df = counts_df.select("minute", F.col("checkpoint").alias("seen_at"))
    minutes_df = (
        watermark_minutes_df.unionByName(event_minutes_df, allowMissingColumns=True)
        .groupBy("minute")
        .agg(F.min("reached_at").alias("reached_at"), F.min("seen_at").alias("seen_at"))
        .withColumn("backward", -F.col("minute"))
    )
    close_times_df = with_running_aggregates(
        minutes_df, [], ["backward"], closed_at=running_min("reached_at")
    )
    commit_time = F.when(
        F.col("closed_at").isNotNull(), F.greatest("closed_at", "seen_at")
    )
    is_on_time = F.col("checkpoint") <= F.col("commit")
    return (
        counts_df.join(
            close_times_df.select("minute", commit_time.alias("commit")), "minute"
        )
        .groupBy("minute", "commit")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_on_time, F.col("n")).otherwise(0)).alias("rows_at_commit"),
            F.count_if(~is_on_time).alias("n_reopened"),
        )
        .withColumns(MINUTELY.values(F.timestamp_seconds("minute")))
        .select(
            *MINUTELY.keys,
            "n_rows",
            _instant("commit", "committed_at"),
            "rows_at_commit",
            "n_reopened",
        )
    )


def count_late_by_delay(
    events_df: DataFrame, delays_in_minutes: Sequence[int]
) -> DataFrame:
    """For each commit delay, count messages that would arrive after their minute partition closed.

    A message is late if, at the last checkpoint before its arrival, the watermark had reached the
    start of its minute plus the delay. Each late message requires republishing the partition.
    """
    counts_df = _group_by_checkpoint(events_df)
    preceding_window = Window.orderBy("checkpoint").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = (
        counts_df.groupBy("checkpoint")
        .agg(F.max("newest").alias("newest"))
        .select(
            "checkpoint",
            _watermark(F.max("newest").over(preceding_window)).alias("mark"),
        )
    )
    seconds_past_start = F.col("mark") - F.col("minute")
    late_counts = {
        f"missed_{delay}": F.sum(
            F.when(seconds_past_start >= delay * MINUTE, F.col("n"))
        )
        for delay in delays_in_minutes
    }
    partitions_df = (
        counts_df.join(watermarks_df, "checkpoint")
        .groupBy("minute")
        .agg(
            F.sum("n").alias("n"),
            *(count.alias(name) for name, count in late_counts.items()),
        )
    )
    delay_stats = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.zeroifnull(F.sum("n")).alias("n_messages"),
            F.zeroifnull(F.sum(name)).alias("n_missed"),
            (F.zeroifnull(F.sum(name)) / F.sum("n")).alias("missed_share"),
            F.count(name).alias("n_partitions_hit"),
        )
        for delay, name in zip(delays_in_minutes, late_counts, strict=True)
    ]
    return partitions_df.agg(F.array(*delay_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_empty_minutes(decoded_df: DataFrame) -> DataFrame:
    """Find ranges of event-time minutes with no events, between the first and last arrival minute.

    Pass all decoded messages: invalid ones and those without a timestamp also show the topic was live.
    """
    arrival_minute = period_start_epoch("arrived_at", MINUTE)
    minutes_df = materialize(
        decoded_df.groupBy(
            period_start_epoch("event_time", MINUTE).alias("minute")
        ).agg(F.min(arrival_minute).alias("first"), F.max(arrival_minute).alias("last"))
    )
    lower_bound_df = minutes_df.agg((F.min("first") - MINUTE).alias("minute"))
    upper_bound_df = minutes_df.agg(F.max("last").alias("minute"))
    non_empty_df = minutes_df.filter(
        F.col("minute").between(lower_bound_df.scalar(), upper_bound_df.scalar())
    )
    gap_start = F.lag("minute").over(Window.orderBy("minute")) + MINUTE
    return (
        non_empty_df.select("minute")
        .union(lower_bound_df)
        .union(upper_bound_df)
        .withColumn("start", gap_start)
        .filter("start < minute")
        .select(
            _instant("start", "gap_start"),
            _instant("minute", "gap_end"),
            F.expr(f"(minute - start) div {MINUTE} AS n_minutes"),
        )
    )

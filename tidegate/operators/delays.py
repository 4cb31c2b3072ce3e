"""Measure clock skew and lag between a message's event time and its arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.clock import HOUR, WATERMARK_DELAY_SECONDS, period_start
from tidegate.operators.running import compute_lower_median

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def compute_clock_skew(
    events: DataFrame, sender_column: str, time_field: str
) -> DataFrame:
    """Compute each sender's clock skew from the broker and compare it with the watermark delay.

    A clock that is `ahead` closes partitions early, and one that is `behind` keeps reopening them.
    The verdict uses the median skew so that a few delayed messages do not affect it.
    """
    skew = F.col(time_field) - F.unix_millis("arrived_at")
    skews = events.filter(F.col(sender_column).isNotNull()).select(
        sender_column, skew.alias("skew")
    )
    median = F.col("median")
    tolerance_ms = WATERMARK_DELAY_SECONDS * 1000
    verdict = F.when(median > tolerance_ms, "ahead").when(
        median < -tolerance_ms, "behind"
    )
    return compute_lower_median(skews, [sender_column], "skew").select(
        sender_column,
        F.col("n").alias("n_messages"),
        F.col("least").alias("min_skew_ms"),
        median.alias("median_skew_ms"),
        F.col("greatest").alias("max_skew_ms"),
        verdict.otherwise("ok").alias("verdict"),
    )


def compute_lag_quantiles(
    events: DataFrame, time_field: str, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate event-to-arrival lag quantiles per hour, using mergeable sketches."""
    lag = F.unix_millis("arrived_at") - F.col(time_field)
    quantiles = F.percentile_approx(lag, list(_QUANTILES.values()), int(1 / rank_error))
    return events.groupBy(period_start("arrived_at", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_messages"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )

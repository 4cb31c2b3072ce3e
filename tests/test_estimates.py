"""Tests for estimates on inputs large enough that the results are approximate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_row_tuples
from tests.logs import utc_time
from tidegate.operators import delays, volume


def test_approx_distinct_devices_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    events_df = spark.range(0, 120_000, numPartitions=1).selectExpr(
        "string(id % 90000) AS device", "'day' AS logday", "string(id div 40000) AS h"
    )

    def collect_estimates(df):
        estimates_df = volume.estimate_distinct_by_grain(
            volume.build_hourly_sketches(df, "device")
        )
        return to_row_tuples(estimates_df.select("grain", "h", "approx_devices"))

    estimates = collect_estimates(events_df)
    assert len(estimates) == 5
    for grain, _, estimate in estimates:
        assert estimate == pytest.approx(
            40_000 if grain == "hour" else 90_000, rel=0.05
        )
    assert_same_rows(
        collect_estimates(events_df.union(events_df).repartition(7)), estimates
    )


def test_lag_quantiles_are_within_rank_error_tolerance(spark):
    events_df = spark.range(1, 100_001).repartition(7)
    events_df = events_df.selectExpr(
        "timestamp_millis(0) AS arrived_at", "-id AS ctime"
    )
    [(_, n_messages, *quantiles)] = to_row_tuples(
        delays.compute_lag_quantiles(events_df, "ctime")
    )
    assert n_messages == 100_000
    assert quantiles == pytest.approx([50_000, 95_000, 99_000], abs=201)


def test_forecast_excludes_data_from_target_day(spark):
    start_seconds = int(utc_time("2024-10-24 00:00").timestamp())
    counts_df = spark.range(-6 * 24, 24).select(
        F.lit("ping").alias("name"),
        F.timestamp_seconds(start_seconds + F.col("id") * 3600).alias("hour_start"),
        F.expr("if(id < 0, 10 * pmod(id, 24) + 10, 9999) AS n"),
    )
    forecast_df = volume.forecast_day(counts_df, "2024-10-24", n_days=6).orderBy(
        "hour_start"
    )
    assert to_row_tuples(forecast_df.select("predicted_rows")) == [
        (10.0 * hour + 10,) for hour in range(24)
    ]

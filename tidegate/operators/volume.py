"""Traffic volume metrics: distinct counts, anomaly detection and forecasting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.clock import DAY, HOUR, period_start_epoch, parse_utc_datetime
from tidegate.storage.scratch import materialize

# A theta sketch keeps the 2**14 smallest hashes: at most 128 KiB, with a standard error of 0.8%.
# Unlike Spark's HLL sketch, it gives the same estimate regardless of row or merge order.
_SKETCH_LOG_SIZE = 14
_HOURS_PER_DAY = DAY // HOUR


def build_hourly_sketches(df: DataFrame, device_col: str) -> DataFrame:
    """Return the row count and a mergeable distinct-device sketch for each hourly partition."""
    # Hash the device ID first because sketches ignore empty strings.
    device_hash = F.when(F.isnotnull(device_col), F.xxhash64(device_col))
    return df.groupBy("logday", "h").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(device_hash, _SKETCH_LOG_SIZE).alias("sketch"),
    )


def estimate_distinct_by_grain(sketches_df: DataFrame) -> DataFrame:
    """Roll up hourly sketches into row counts and distinct device estimates by hour, day and overall."""
    merged_sketch = F.theta_union_agg("sketch", _SKETCH_LOG_SIZE)
    aggs = [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.zeroifnull(F.theta_sketch_estimate(merged_sketch)).alias("approx_devices"),
    ]
    hourly_df, daily_df, overall_df = (
        sketches_df.groupBy(*keys).agg(*aggs).select(F.lit(grain).alias("grain"), "*")
        for grain, keys in {
            "hour": ["logday", "h"],
            "day": ["logday"],
            "all": [],
        }.items()
    )
    return hourly_df.unionByName(daily_df, True).unionByName(overall_df, True)


def detect_volume_anomalies(
    decoded_df: DataFrame, history_df: DataFrame, n_days: int = 7
) -> DataFrame:
    """Compare each hour a topic was live with the median volume for that hour on previous days.

    An hour is `low` below half the median and `high` above twice the median. Both inputs need an
    `event_time` column, which may be null. `n_days` must be odd.
    """
    event_hour = period_start_epoch("event_time", HOUR).alias("hour")
    arrival_hour = period_start_epoch("arrived_at", HOUR)
    counts_df = materialize(
        decoded_df.groupBy(event_hour).agg(
            F.count("*").alias("n_rows"),
            F.min(arrival_hour).alias("first"),
            F.max(arrival_hour).alias("last"),
        )
    )
    first_hour, last_hour = counts_df.agg(
        F.zeroifnull(F.min("first")), F.zeroifnull(F.max("last"))
    ).first()
    day_start = first_hour - first_hour % DAY

    time_of_day = F.pmod("hour", F.lit(DAY)).alias("time_of_day")
    # Hours with zero rows are missing from the list, so index the median in descending order.
    median = F.get(F.sort_array(F.collect_list("count"), asc=False), n_days // 2)
    baseline_df = (
        history_df.groupBy(event_hour)
        .count()
        .filter(F.col("hour").between(day_start - n_days * DAY, day_start - 1))
        .groupBy(time_of_day)
        .agg(median.alias("usual_rows"))
    )
    verdict = (
        F.when(F.expr("2 * n_rows < usual_rows"), "low")
        .when(F.expr("n_rows > 2 * usual_rows"), "high")
        .otherwise("normal")
    )
    hours_df = decoded_df.sparkSession.range(first_hour, last_hour, HOUR).toDF("hour")
    return (
        hours_df.select("hour", time_of_day)
        .join(counts_df, "hour", "left")
        .join(baseline_df, "time_of_day", "left")
        .fillna(0)
        .select(
            F.timestamp_seconds("hour").alias("hour_start"),
            "n_rows",
            "usual_rows",
            verdict.alias("verdict"),
        )
    )


def hourly_counts(events_df: DataFrame) -> DataFrame:
    """Return the row count `n` per non-null `name` and hour of `event_time`."""
    return (
        events_df.filter("name IS NOT NULL AND event_time IS NOT NULL")
        .groupBy(
            "name",
            F.timestamp_seconds(period_start_epoch("event_time", HOUR)).alias(
                "hour_start"
            ),
        )
        .agg(F.count("*").alias("n"))
    )


def forecast_day(counts_df: DataFrame, day: str | datetime, n_days: int) -> DataFrame:
    """Forecast `predicted_rows` per name and hour of `day` from previous days' `hourly_counts`.

    Hourly means are noisy for rare names, so they are shrunk toward a pooled estimate: the name's
    daily volume times the hour-of-day seasonality across all names. The more of the difference that
    day-to-day noise explains, the stronger the shrinkage. The prediction is the median of a Poisson
    distribution with the resulting mean, which minimizes absolute error.
    """
    if n_days < 2:
        raise ValueError("telling noise from rhythm takes at least two days")
    day_start = int(parse_utc_datetime(day).timestamp())
    offset_seconds = F.unix_seconds("hour_start") - day_start
    training_df = counts_df.filter(
        offset_seconds.between(-n_days * DAY, -1)
    ).withColumn("hour", F.pmod(offset_seconds, F.lit(DAY)) / HOUR)
    hourly_sums = ", ".join(
        f"sum(if(hour = {hour}, n, 0))" for hour in range(_HOURS_PER_DAY)
    )
    seasonality = training_df.agg(
        F.expr(f"transform(array({hourly_sums}), s -> s / sum(n))")
    ).scalar()
    name_stats_df = training_df.groupBy("name").agg(
        F.expr(f"transform(array({hourly_sums}), s -> s / {n_days}) AS own"),
        (F.sum("n") / n_days).alias("daily"),
        F.expr(
            "double(sum(cast(n AS decimal(18)) * cast(n AS decimal(18)))) AS squares"
        ),
    )

    def sum_of_squares(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0D, (total, x) -> total + x * x)"

    noise_variance = F.expr(
        f"(squares / {n_days} - {sum_of_squares('own')}) / {n_days - 1}"
    )
    squared_diff = F.expr(sum_of_squares("zip_with(own, shared, (a, b) -> a - b)"))
    weight = F.least(
        F.greatest(1 - F.try_divide(noise_variance, squared_diff), F.lit(0.0)),
        F.lit(1.0),
    )
    mean = F.expr("shared[pos] + trust * (col - shared[pos])")
    median = F.greatest(
        F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean)), F.lit(0)
    )
    return (
        name_stats_df.withColumn("rhythm", seasonality)
        .withColumn("shared", F.expr("transform(rhythm, share -> share * daily)"))
        .withColumn("trust", weight)
        .select("name", "shared", "trust", F.posexplode("own"))
        .select(
            "name",
            F.timestamp_seconds(F.col("pos").cast("bigint") * HOUR + day_start).alias(
                "hour_start"
            ),
            median.cast("double").alias("predicted_rows"),
        )
    )

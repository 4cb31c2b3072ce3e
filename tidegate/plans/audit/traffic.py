"""Reports on traffic volume, key distribution and ingestion job metrics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import run_together
from tidegate.functions.clock import event_time
from tidegate.jobs.base import Job
from tidegate.jobs.bucket_ingest import BucketIngest
from tidegate.jobs.counters import AdCounts, HotKeys
from tidegate.jobs.monitoring import record_metrics
from tidegate.jobs.settings import StreamSettings, TopicSettings
from tidegate.jobs.table_ingest import AdLogIngest, DeviceHourlyIngest
from tidegate.operators import volume
from tidegate.operators.decode import decode
from tidegate.operators.offsets import compute_shard_load
from tidegate.plans.common import (
    ad_settings,
    bucket_settings,
    device_settings,
    job_paths,
    create_playback,
)
from tidegate.sources.datasets import (
    SOURCE_FORMATS,
    TOPIC_FORMATS,
    read_device_history,
    read_table,
    table_path,
)
from tidegate.sources.formats import DEVICE_EVENT
from tidegate.storage.scratch import Workspace, materialize
from tidegate.streaming.metrics import read_metrics


def shard_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each shard's hourly load, peak rate and hottest key."""
    return compute_shard_load(read_table(spark, data_dir, "device_stream"))


def ad_type_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of ad events by minute and ad type, including late events."""
    paths = job_paths(Workspace(spark, "ad_counts"), "counts")
    job = AdCounts(
        spark, TopicSettings(source=table_path(data_dir, "ad_topic"), **paths)
    )
    job.catch_up()
    return job.read()


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.02
) -> DataFrame:
    """Stream all three sources in bounded memory and report the hot keys in each."""
    workspace = Workspace(spark, "hot_keys")

    def find_hot_keys(name: str) -> DataFrame:
        settings_cls = TopicSettings if name in TOPIC_FORMATS else StreamSettings
        job = HotKeys(
            spark,
            settings_cls(
                source=table_path(data_dir, name), **job_paths(workspace, name)
            ),
        )
        job.catch_up()
        return job.summary.read(min_share).select(F.lit(name).alias("source_name"), "*")

    reports = run_together(
        spark, *(partial(find_hot_keys, name) for name in SOURCE_FORMATS)
    )
    return reduce(DataFrame.union, reports)


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly sketches and estimate distinct devices by hour, by day and overall."""
    sketches_df = volume.build_hourly_sketches(
        read_device_history(spark, data_dir), "deviceId"
    )
    return volume.estimate_distinct_by_grain(materialize(sketches_df))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours where the device topic's volume is far from the baseline for that time of day."""
    decoded_df = decode(
        read_table(spark, data_dir, "device_topic"), DEVICE_EVENT.keeping()
    )
    return volume.detect_volume_anomalies(
        decoded_df, _read_history_with_event_time(spark, data_dir)
    )


def forecast_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    day: str = "2024-10-24",
    n_training_days: int = 6,
) -> DataFrame:
    """Return each name's forecast and actual hourly volume for a held-out day."""
    counts_df = materialize(
        volume.hourly_counts(_read_history_with_event_time(spark, data_dir))
    )
    forecast_df = volume.forecast_day(counts_df, day, n_training_days)
    return forecast_df.join(counts_df, ["name", "hour_start"], "left").select(
        "name", "hour_start", F.zeroifnull("n").alias("actual_rows"), "predicted_rows"
    )


def live_ingest_metrics(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Run the three ingestion jobs concurrently and return their per-batch metrics."""
    workspace = Workspace(spark, "metrics")
    metrics_dir = workspace.claim("metrics")
    playbacks = {
        name: create_playback(workspace, data_dir, name) for name in SOURCE_FORMATS
    }
    hourly_settings = device_settings(
        workspace, playbacks["device_topic"].path, on_bad_message="quarantine"
    )
    jobs = {
        "ad_topic": AdLogIngest(
            spark, ad_settings(workspace, playbacks["ad_topic"].path)
        ),
        "device_topic": DeviceHourlyIngest(spark, hourly_settings),
        "device_stream": BucketIngest(
            spark, bucket_settings(workspace, playbacks["device_stream"].path)
        ),
    }

    def run_job(source: str, job: Job) -> None:
        record_metrics(job, metrics_dir)
        for _ in playbacks[source].in_stages(n_batches):
            job.catch_up()
        workspace.discard(playbacks[source].path)

    run_together(
        spark, *(partial(run_job, source, job) for source, job in jobs.items())
    )
    return read_metrics(spark, metrics_dir)


def _read_history_with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_device_history(spark, data_dir).withColumn(
        "event_time", event_time("ctime")
    )

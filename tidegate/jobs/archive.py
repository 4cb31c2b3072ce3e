"""Archive a raw stream as unparsed text to keep it beyond the stream's retention period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import parallelism
from tidegate.functions.folder_names import encode_folder_name
from tidegate.jobs.base import Job
from tidegate.jobs.settings import StreamSettings
from tidegate.operators.decode import cast_payload_to_string
from tidegate.operators.segments import RollRule, number_segments
from tidegate.operators.spread import binned_range_join
from tidegate.storage.scratch import file_writer, materialize
from tidegate.storage.sized_writer import TARGET_FILE_BYTES
from tidegate.streaming.text_archive import ARCHIVE_ROLLING_POLICY, TextArchiveSink


@dataclass(frozen=True, kw_only=True)
class ArchiveSettings(StreamSettings):
    """Settings for `TextArchive`."""

    trigger_seconds: int = 60
    max_file_bytes: int = ARCHIVE_ROLLING_POLICY.max_bytes

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_roll_within(ARCHIVE_ROLLING_POLICY.max_idle_seconds)


class TextArchive(Job):
    """Writes raw records to UTF-8 text files as they arrive."""

    def __init__(self, spark: SparkSession, settings: ArchiveSettings):
        super().__init__(spark, settings)
        self.archive = TextArchiveSink(
            spark,
            settings.path,
            self.flow.state_folder("archive"),
            settings.max_file_bytes,
        )
        self.flow.route(self.archive)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return cast_payload_to_string(messages).select("payload")


def write_segments(
    records: DataFrame, path: str, rolling_policy: RollRule = ARCHIVE_ROLLING_POLICY
) -> DataFrame:
    """Write each shard's raw payloads to a new folder, one file per segment; return the segments.

    Segment boundaries use arrival time rather than processing time, so the output files are
    deterministic. Boundaries are computed without the payloads, which are shuffled only once.
    """
    record_size = (F.octet_length("payload") + 1).alias("size")
    sizes_df = records.select("shard_id", "sequence_no", "arrived_at", record_size)
    numbered_df = number_segments(
        sizes_df,
        ["shard_id"],
        ["sequence_no"],
        rolling_policy,
        size="size",
        time="arrived_at",
    )
    segments_df = materialize(
        numbered_df.groupBy("shard_id", "segment_no").agg(
            F.min("sequence_no").alias("first_sequence_no"),
            F.max("sequence_no").alias("last_sequence_no"),
            F.min_by("arrived_at", "sequence_no").alias("opened_at"),
            F.count("*").alias("n_records"),
            F.sum("size").alias("n_bytes"),
        )
    )
    n_bytes = segments_df.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]
    n_tasks = max(parallelism(records.sparkSession), n_bytes // TARGET_FILE_BYTES)
    ranges_df = segments_df.selectExpr(
        "shard_id",
        "segment_no",
        "first_sequence_no AS first",
        "last_sequence_no AS last",
    )
    partition_columns = ["shard", "segment_no"]
    lines_df = (
        binned_range_join(records, ranges_df, "shard_id", "sequence_no")
        .withColumn("shard", encode_folder_name(F.col("shard_id")))
        .repartition(n_tasks, *partition_columns)
        .sortWithinPartitions(*partition_columns, "sequence_no")
        .select(F.col("payload").cast("string"), *partition_columns)
    )
    file_writer(lines_df).partitionBy(*partition_columns).text(path)
    return segments_df

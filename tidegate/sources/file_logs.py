"""File-backed sources for topics, sharded streams and text archives."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tidegate.execution import cores, create_lookup_df
from tidegate.sources.base import Source
from tidegate.sources.positions import (
    AT_TIMESTAMP,
    GROUP_OFFSETS,
    LATEST,
    StartPosition,
)
from tidegate.storage.files import FileSystem, escape_glob

# Cap the batch size when reading a backlog so the decoded data fits in the cluster.
_BATCH_BYTES_PER_CORE = 128 * 2**20

# By default, Spark ignores late files that are over a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


class _FileSource(Source):
    """A source that reads each file under `path` once. Files must be atomic and immutable.

    Spark tracks files that are at most `max_file_age` older than the newest file and ignores
    older ones. Lower it to bound memory usage, provided files never arrive that late.
    """

    def __init__(
        self,
        path: str,
        max_batch_bytes: int | None = None,
        max_file_age: str = UNLIMITED_FILE_AGE,
    ):
        self.path = path.rstrip("/")
        self.max_batch_bytes = max_batch_bytes
        self.max_file_age = max_file_age

    @abstractmethod
    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Return the source's current contents as a batch DataFrame."""

    def backlog(self, spark: SparkSession, checkpoint: str) -> dict[int, int] | None:
        """Count unread messages, scanning only files absent from the checkpoint's source log."""
        log_path = f"{checkpoint}/sources/0"
        if not FileSystem(spark, log_path).exists(log_path):
            return None
        seen_files_df = spark.read.schema("path string").json(escape_glob(log_path))
        files_df = spark.read.load(
            escape_glob(self.path), "binaryFile", recursiveFileLookup=True
        )
        files_df = files_df.select("_metadata.file_path")
        unread_files = files_df.join(
            seen_files_df,
            _normalize_uri("file_path") == _normalize_uri("path"),
            "left_anti",
        ).collect()
        if not unread_files:
            return {}
        is_unread = F.col("_metadata.file_path").isin(
            [file.file_path for file in unread_files]
        )
        messages_df = self.snapshot(spark).filter(is_unread)
        if "topic_partition" not in messages_df.columns:
            return {0: messages_df.count()}
        return dict(messages_df.groupBy("topic_partition").count().collect())

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        default_batch_bytes = _BATCH_BYTES_PER_CORE * cores(spark)
        pattern = escape_glob(self.path)
        if FileSystem(spark, self.path).is_file(self.path):
            # Spark only streams directories and globs, so pass a single file as a glob.
            parent_dir, separator, name = pattern.rpartition("/")
            pattern = f"{parent_dir}{separator}{{{name}}}"
        return spark.readStream.options(
            path=pattern,
            recursiveFileLookup=True,
            maxFileAge=self.max_file_age,
            maxBytesPerTrigger=self.max_batch_bytes or default_batch_bytes,
        )

    def _prepare_first_start(
        self, stream_df: DataFrame, checkpoint: str, start: StartPosition
    ) -> None:
        """For LATEST, mark existing files as processed in the checkpoint without opening them."""
        if start.kind == LATEST:
            noop_writer = stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: None
            )
            noop_writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            ).awaitTermination()


class FileLog(_FileSource):
    """A topic or sharded stream stored as Parquet files with the `envelope` schema."""

    def __init__(
        self,
        path: str,
        envelope: StructType,
        max_batch_bytes: int | None = None,
        max_file_age: str = UNLIMITED_FILE_AGE,
    ):
        super().__init__(path, max_batch_bytes, max_file_age)
        self.envelope = envelope

    def read(self, spark: SparkSession, start: StartPosition) -> DataFrame:
        messages_df = self._reader(spark).format("parquet").schema(self.envelope).load()
        if start.kind == AT_TIMESTAMP:
            return messages_df.filter(F.col("arrived_at") >= start.time)
        if start.kind == GROUP_OFFSETS:
            offsets = list(start.offsets.items())
            offsets_df = create_lookup_df(
                spark, offsets, "topic_partition bigint, _start bigint"
            )
            is_unread = F.col("_start").isNull() | (
                F.col("topic_offset") >= F.col("_start")
            )
            return (
                messages_df.join(offsets_df, "topic_partition", "left")
                .filter(is_unread)
                .drop("_start")
            )
        return messages_df

    def snapshot(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(self.envelope).option("recursiveFileLookup", True)
        return reader.parquet(escape_glob(self.path))


class TextLines(_FileSource):
    """A directory of UTF-8 text files with one record per line, including empty lines."""

    def read(self, spark: SparkSession, start: StartPosition) -> DataFrame:
        if start.kind in (AT_TIMESTAMP, GROUP_OFFSETS):
            raise ValueError(
                f"text files have no times or offsets to start {start.kind}"
            )
        return self._reader(spark).format("text").schema("payload string").load()

    def snapshot(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema("payload string").option("recursiveFileLookup", True)
        return reader.text(escape_glob(self.path))


def _normalize_uri(column_name: str) -> Column:
    """Collapse the slashes after the scheme, since a URI without a host can have one or three."""
    return F.regexp_replace(column_name, r"^(\w+):/+", "$1:/")

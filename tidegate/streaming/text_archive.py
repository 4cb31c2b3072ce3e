"""Archive raw records as newline-delimited UTF-8 text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegate.functions.clock import MINUTE
from tidegate.operators.segments import RollRule
from tidegate.storage.files import escape_glob
from tidegate.storage.ledger import Plan
from tidegate.storage.scratch import ScratchSpace, file_writer, get_scratch_id
from tidegate.streaming.sink import Batch, Sink

# Size, age and idle time limits for rolling an archive file.
ARCHIVE_ROLLING_POLICY = RollRule(
    max_bytes=2**30,
    may_overflow=True,
    max_age_seconds=15 * MINUTE,
    max_idle_seconds=5 * MINUTE,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROW_NUMBERS_PER_TASK = 2**33


class TextArchiveSink(Sink):
    """Writes the text column `payload` of each batch to a new directory under `path`.

    Every batch closes its files, so their age and idle time never exceed the trigger interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_path: str,
        max_bytes: int = ARCHIVE_ROLLING_POLICY.max_bytes,
    ):
        super().__init__(spark, state_path)
        self.path = path.rstrip("/")
        self.max_bytes = max_bytes
        self._scratch = ScratchSpace(spark, f"{self.path}/_staging")
        self._scratch.make_folder(self.path)

    def read(self) -> DataFrame:
        """Read the archive as a DataFrame with one row per `line`."""
        reader = self.spark.read.schema("line string").option(
            "recursiveFileLookup", True
        )
        return reader.text(escape_glob(self.path))

    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        records = batch.rows.select(
            "payload",
            (F.octet_length("payload") + 1).alias("size"),
            F.spark_partition_id().alias("task"),
            (F.monotonically_increasing_id() % _ROW_NUMBERS_PER_TASK).alias("row_no"),
        )
        max_task_size_df = (
            records.groupBy("task").agg(F.sum("size").alias("size")).agg(F.max("size"))
        )
        if (
            batch.n_bytes <= self.max_bytes
            or max_task_size_df.first()[0] <= self.max_bytes
        ):
            partition_cols = []
            is_first_in_file = F.col("row_no") == 0
        else:
            # Split by start offset at half the size limit, leaving room for each file's last record.
            task_window = Window.partitionBy("task").orderBy("row_no")
            start_offset = F.sum("size").over(task_window) - F.col("size")
            records = records.withColumn(
                "part", F.floor(start_offset / (self.max_bytes // 2))
            )
            records = records.withColumn("before", F.lag("part").over(task_window))
            records = records.sortWithinPartitions("task", "part", "row_no")
            partition_cols = ["task", "part"]
            is_first_in_file = ~F.col("part").eqNullSafe(F.col("before"))

        # Readers strip a BOM at the start of a file, so prepend another to preserve the payload's.
        needs_bom = is_first_in_file & F.col("payload").startswith(_BYTE_ORDER_MARK)
        line = F.concat(F.when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), "payload")
        staging_dir = self._scratch.new_path("text")
        file_writer(records.select(line, *partition_cols)).partitionBy(
            *partition_cols
        ).text(staging_dir)
        return {"folder": staging_dir}

    def _publish(self, plan: Plan) -> None:
        dir_name = f"batch-{plan['batch_id']:09d}-{get_scratch_id(plan['folder'])}"
        self._scratch.move_data(plan["folder"], f"{self.path}/{dir_name}")

    def _tidy(self, plan: Plan) -> None:
        self._scratch.discard(plan["folder"])

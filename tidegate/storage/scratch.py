"""Scratch space on shared storage that is accessible to all executors and survives executor loss.

All deletes in the library go through this module and are limited to data created by the current run.
"""

from __future__ import annotations

import uuid
from collections import OrderedDict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tidegate.storage.files import SUCCESS_MARKER, FileSystem, escape_glob

# File name prefix that uniquely identifies the data files written by this run.
_OWN_FILE_PREFIX = f"part-{uuid.uuid4().hex[:16]}"

# The paths most recently created by this run, oldest first. An evicted path is no longer treated
# as owned by this run, so it is archived instead of deleted.
_CREATED_PATHS: OrderedDict[str, None] = OrderedDict()
_MAX_TRACKED_PATHS = 200_000

# Session config key for the folder of the innermost `temporary_results` block.
_RESULTS_FOLDER_CONF = "spark.tidegate.resultsFolder"

_single_machine_folder: str | None = None

# By default, Hadoop writes a checksum file next to every data file on a mounted file system.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def file_writer(df: DataFrame, tag: str = "") -> DataFrameWriter:
    """Return a writer whose output file names include this run's prefix and `tag`."""
    options = {
        "mapreduce.output.basename": f"{_OWN_FILE_PREFIX}-{tag}".rstrip("-"),
        # A success marker signals a committed partition, so the write itself must not create one.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    if df.sparkSession.conf.get("spark.hadoop.fs.file.impl", None) is None:
        options |= _NO_CHECKSUM_OPTIONS
    return df.write.options(**options)


def unique_id() -> str:
    """Generate a random ID. It starts with a letter so that Spark never infers a numeric type."""
    return f"x{uuid.uuid4().hex[:20]}"


def get_scratch_id(scratch_path: str) -> str:
    """Extract the unique ID from a path returned by `ScratchSpace.new_path`."""
    return scratch_path.rpartition("=")[2]


class ScratchSpace(FileSystem):
    """Allocates unused paths under a root. Files from earlier runs are left untouched."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.root = self.qualified(root)
        self._own_paths: set[str] = set()

    def claim(self, name: str) -> str:
        """Reserve and return the path `name` under the root. The path must not already exist."""
        path = f"{self.root}/{name}"
        if self.exists(path):
            raise FileExistsError(f"{path} exists; is a second writer running?")
        self._own_paths.add(path)
        _track_created_path(path)
        return path

    def new_path(self, label: str) -> str:
        """Allocate a path, named like a partition so that Spark can read several as one table."""
        return self.claim(f"{label}={unique_id()}")

    def move_data(self, source: str, target: str) -> bool:
        was_renamed = super().move_data(source, target)
        if was_renamed and _was_created(source):
            _track_created_path(target)
        return was_renamed

    def discard(self, path: str) -> None:
        """Delete a path allocated by this instance. Other paths are ignored."""
        if path in self._own_paths:
            self._own_paths.remove(path)
            self._delete(path)

    def discard_published(self, path: str) -> bool:
        """Delete a data file or folder if this run created all of it. Return True if deleted."""
        names = set(self.names(path)) - {SUCCESS_MARKER}
        has_only_owned_files = bool(names) and all(map(_is_own_file, names))
        is_owned = _is_own_file(path.rpartition("/")[2]) or _was_created(path)
        return is_owned and has_only_owned_files and self._delete(path)

    def give_way(self, path: str, new_name: str, keeping_at: str) -> None:
        """Rename a data file to `new_name` so that its replacement can overwrite it.

        The file is first backed up to `keeping_at`, unless this run wrote it.
        """
        folder, _, name = path.rpartition("/")
        if not _is_own_file(name):
            self.copy_file(path, keeping_at)
        self._rename(path, f"{folder}/{new_name}")

    def _delete(self, path: str) -> bool:
        _CREATED_PATHS.pop(path, None)
        return self._fs.delete(self._path(path), True)


def _is_own_file(name: str) -> bool:
    return name.startswith(_OWN_FILE_PREFIX)


def _track_created_path(path: str) -> None:
    _CREATED_PATHS[path] = None
    if len(_CREATED_PATHS) > _MAX_TRACKED_PATHS:
        _CREATED_PATHS.popitem(last=False)


def _was_created(path: str) -> bool:
    """Return whether this run created the path or one of its ancestors."""
    return any(
        prefix in _CREATED_PATHS
        for prefix in accumulate(path.split("/"), "{}/{}".format)
    )


def set_local_scratch_folder(folder: str) -> None:
    """Name the folder for local sessions that leave `spark.checkpoint.dir` unset."""
    global _single_machine_folder
    _single_machine_folder = folder


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and context.master.partition("[")[0] == "local":
        folder = _single_machine_folder
    if not folder:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return folder.rstrip("/")


class Workspace(ScratchSpace):
    """A temporary folder on shared storage for the output of a single operation.

    The folder is deleted by `close`, which is called on exit when used as a context manager.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.name = f"{label}_{unique_id()}"
        self._folder_of: dict[int, tuple[DataFrame, str]] = {}
        super().__init__(spark, f"{_results_folder(spark)}/{self.name}")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Like the module-level `materialize`, but files are deleted when the workspace closes."""
        folder = self.claim(f"step_{unique_id()}")
        materialized_df = _materialize(df, folder)
        self._folder_of[id(materialized_df)] = materialized_df, folder
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames materialized here. They must not be read again."""
        for df in dfs:
            if id(df) in self._folder_of:
                self.discard(self._folder_of.pop(id(df))[1])

    def close(self) -> None:
        self._delete(self.root)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.close()


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[Workspace]:
    """On exit, delete everything the session's plans and operators materialized in the block.

    Their results are backed by those files, so consume or write them out inside the block.
    """
    previous_folder = spark.conf.get(_RESULTS_FOLDER_CONF, "")
    with Workspace(spark, "results") as workspace:
        spark.conf.set(_RESULTS_FOLDER_CONF, workspace.root)
        try:
            yield workspace
        finally:
            spark.conf.set(_RESULTS_FOLDER_CONF, previous_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates lineage in a way that survives executor loss, and snapshots a result whose
    input is about to change. The files last until the enclosing `temporary_results` block exits.
    """
    return _materialize(df, f"{_results_folder(df.sparkSession)}/step_{unique_id()}")


def _results_folder(spark: SparkSession) -> str:
    return (
        spark.conf.get(_RESULTS_FOLDER_CONF, "") or f"{shared_folder(spark)}/tidegate"
    )


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    file_writer(df).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))

"""Utilities for file metadata and small control files on any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import closing
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

SUCCESS_MARKER = "_SUCCESS"

# All tables share one thread pool, since each thread holds its own JVM connection.
_REQUESTS = ThreadPoolExecutor(8, thread_name_prefix="tidegate-files")


def set_file_threads(n_threads: int) -> None:
    """Set the request concurrency. Use more threads for object stores, which rename by copying."""
    global _REQUESTS
    _REQUESTS = ThreadPoolExecutor(n_threads, thread_name_prefix="tidegate-files")


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_visible(name: str) -> bool:
    """Return whether a file or directory with this name is visible to readers."""
    return not name.startswith((".", "_"))


def run_concurrently(func: Callable[[T], R], items: Iterable[T]) -> dict[T, R]:
    """Apply `func` to each item concurrently to hide file system latency.

    No calls are still running when this returns or raises. `func` must not call `run_concurrently`.
    """
    items = list(items)
    if len(items) <= 2:
        return {item: func(item) for item in items}
    futures = {item: _REQUESTS.submit(func, item) for item in items}
    wait(futures.values())
    return {item: future.result() for item, future in futures.items()}


class FileSystem:
    """A wrapper around the Hadoop file system for `path`. It never processes row data."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = self._jvm = spark._jvm
        self._new_array = spark.sparkContext._gateway.new_array
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(jvm, "scala.Predef").genericWrapArray
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_mounted = self._fs.getUri().getScheme() == "file"
        if self._is_mounted and "getRawFileSystem" in dir(self._fs):
            # On local paths, Hadoop would otherwise write a checksum file next to every marker.
            self._fs = self._fs.getRawFileSystem()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names, including hidden ones. Return [] if it doesn't exist."""
        return sorted(self._list(directory)[0])

    def data_files(self, directory: str) -> dict[str, int]:
        """Return the name and size of each visible file in a directory, non-recursively."""
        names, statuses = self._list(directory)
        visible = {
            name: statuses[i] for i, name in enumerate(names) if is_visible(name)
        }
        return {
            name: status.getLen() for name, status in visible.items() if status.isFile()
        }

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a new text file."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        if self.exists(path):
            raise FileExistsError(path)
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self._rename(temp_path, path)

    def touch(self, path: str) -> None:
        """Create an empty marker file, or overwrite it to update its modification time."""
        self._fs.create(self._path(path), True).close()

    def make_folder(self, directory: str) -> None:
        if not self.exists(directory):
            self._fs.mkdirs(self._path(directory))

    def move_data(self, source: str, target: str) -> bool:
        """Move the files in `source` into `target`. Safe to retry after a crash.

        Return True if `target` did not exist and the entire `source` directory was renamed.
        """
        if not self.exists(target):
            self.make_folder(target.rpartition("/")[0])
            self._rename(source, target)
            return True
        for name in filter(is_visible, self.names(source)):
            self._rename(f"{source}/{name}", f"{target}/{name}")
        return False

    def copy_file(self, source: str, target: str) -> None:
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._fs,
            self._path(source),
            self._fs,
            self._path(target),
            False,
            self._fs.getConf(),
        )

    def total_bytes(self, directory: str) -> int:
        """Return the total size of all files under a directory, recursively."""
        return (
            self._fs.getContentSummary(self._path(directory)).getLength()
            if self.exists(directory)
            else 0
        )

    def _list(self, directory: str) -> tuple[list[str], list]:
        """List a directory's entry names and statuses, fetching all names in one JVM call."""
        path = self._path(directory)
        if not self._fs.exists(path):
            return [], []
        statuses = self._fs.listStatus(path)
        paths = self._as_sequence(self._paths_of(statuses)).mkString("\0")
        return [
            entry.rpartition("/")[2] for entry in paths.split("\0") if entry
        ], statuses

    def _rename(self, source: str, target: str) -> None:
        """Rename a path, overwriting any file at `target` (atomically where supported)."""
        paths = self._path(source), self._path(target)
        if not self._is_mounted and self.is_file(target):
            options = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            overwrite = self._new_array(options, 1)
            overwrite[0] = options.OVERWRITE
            context.getFileContext(self._fs.getUri(), self._fs.getConf()).rename(
                *paths, overwrite
            )
        elif not self._fs.rename(*paths):
            raise OSError(f"could not move {source} to {target}")

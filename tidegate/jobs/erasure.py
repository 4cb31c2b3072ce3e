"""Delete all rows with the given IDs from a table or content buckets for privacy erasure requests.

A single scan of the ID column finds the affected files, and only those are rewritten. Commits cover
whole folders, so an interrupted erasure loses no unrelated rows and is safe to retry. Rerunning a
completed erasure is a no-op. Drain the ingestion job first, because rows in open partitions are not
in the table yet, and keep it stopped during the erasure.

IDs are matched exactly. Null IDs match nothing, and duplicate IDs have no effect.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidegate.execution import (
    estimate_broadcast_bytes,
    column,
    fits_broadcast,
    create_lookup_df,
)
from tidegate.storage.partitions import get_row_partition
from tidegate.storage.scratch import Workspace
from tidegate.storage.table import (
    PartitionedTable,
    StoredFiles,
    TableEdit,
    get_relative_file_paths,
)
from tidegate.storage.versioned import VersionedTable
from tidegate.streaming.buckets import BucketSink

FILES_PER_COMMIT = 20_000


class ErasureResult(NamedTuple):
    """The `folders` that had rows deleted, and the size of the output's hidden `_retired` folder.

    Replaced files written by another process are moved there rather than deleted. Unless
    `retired_bytes` is 0, erased rows are hidden from readers but remain in storage until that
    folder is purged.
    """

    folders: list[str]
    retired_bytes: int


def erase_from_table(
    table: PartitionedTable,
    id_column: str,
    ids_df: DataFrame,
    files_per_commit: int = FILES_PER_COMMIT,
) -> ErasureResult:
    """Delete the rows whose `id_column` value appears in the single-column `ids_df`.

    For a versioned table, writes new versions of the affected partitions and then retires all of
    the table's old versions.
    """
    edit, changed_partitions = TableEdit(table), []
    with Workspace(table.spark, "erasure") as workspace:
        matches = _ErasureMatches(
            workspace, table.read_with_files(), table.keys, id_column, ids_df
        )
        for files in matches.files(
            files_per_commit, lambda folder: get_row_partition(folder, table.keys)
        ):
            all_files = table.stored_files(files)
            files = all_files if table.is_versioned else files
            partial_rewrites = {
                name: sorted(files[name])
                for name in files
                if files[name] != all_files[name]
            }
            full_rewrites = sorted(files.keys() - partial_rewrites)
            affected_df = table.read(
                full_rewrites + get_relative_file_paths(partial_rewrites)
            )
            staged_change = table.stage(
                matches.others(affected_df),
                replacing=full_rewrites,
                stored_bytes=_total_bytes_by_folder(files),
            )
            edit.commit(staged_change | {"merged": partial_rewrites, "register": False})
            changed_partitions += files
    if isinstance(table, VersionedTable):
        table.retire_versions(keep=1)
    return ErasureResult(sorted(changed_partitions), table.retired_bytes())


def erase_from_buckets(
    buckets: BucketSink,
    id_column: str,
    ids_df: DataFrame,
    files_per_commit: int = FILES_PER_COMMIT,
) -> ErasureResult:
    """Delete the records whose `id_column` value appears in the single-column `ids_df`."""
    buckets.recover()
    changed_buckets = []
    with Workspace(buckets.spark, "erasure") as workspace:
        records_df = buckets.read().select(
            "*", "_metadata.file_name", "_metadata.file_size"
        )
        matches = _ErasureMatches(workspace, records_df, ["bucket"], id_column, ids_df)
        for files in matches.files(files_per_commit, lambda folder: folder.bucket):
            buckets.replace(
                files, matches.others(buckets.read(get_relative_file_paths(files)))
            )
            changed_buckets += files
    return ErasureResult(sorted(changed_buckets), buckets.retired_bytes())


class _ErasureMatches:
    """Maps the IDs to erase to their files. Input rows must have `file_name` and `file_size`."""

    def __init__(
        self,
        workspace: Workspace,
        df: DataFrame,
        keys: Sequence[str],
        id_column: str,
        ids_df: DataFrame,
    ):
        self._id = column(id_column)
        ids_df = workspace.materialize(ids_df.toDF("_listed").dropna().distinct())
        n_bytes = (
            ids_df.agg(F.sum(estimate_broadcast_bytes(ids_df.schema))).first()[0] or 0
        )
        self._is_short = fits_broadcast(n_bytes)
        self._ids = F.broadcast(ids_df) if self._is_short else ids_df
        id_locations_df = df.select(
            F.struct(*keys).alias("_folder"),
            F.col("file_name").alias("_file"),
            F.col("file_size").alias("_size"),
            self._id.alias("_listed"),
        )
        self._hits = workspace.materialize(
            id_locations_df.distinct().join(self._ids, "_listed", "left_semi")
        )
        self._files = workspace.materialize(self._hits.drop("_listed").distinct())

    def files(
        self, files_per_commit: int, get_folder_name: Callable[[Row], str]
    ) -> Iterator[StoredFiles]:
        """Yield the affected files in batches that never split a folder.

        Only one batch is collected to the driver at a time.
        """
        file_counts = (
            self._files.groupBy("_folder").count().orderBy("_folder").collect()
        )
        batches = defaultdict(list)
        for (folder, _), n_preceding_files in zip(
            file_counts, accumulate((n for _, n in file_counts), initial=0)
        ):
            batches[n_preceding_files // files_per_commit].append(tuple(folder))
        partition_schema = self._files.schema["_folder"].dataType
        for batch in batches.values():
            folders_df = create_lookup_df(
                self._files.sparkSession, batch, partition_schema
            )
            files_df = self._files.join(
                folders_df.select(F.struct("*").alias("_folder")), "_folder"
            )
            files = defaultdict(dict)
            for folder, file_name, size in files_df.collect():
                # Spark reports file names URI-encoded.
                files[get_folder_name(folder)][unquote(file_name)] = size
            yield files

    def others(self, df: DataFrame) -> DataFrame:
        """Filter out the rows with an ID to erase. `df` must be read directly from its files."""
        id_matches = self._id == F.col("_listed")
        if self._is_short:
            return df.join(self._ids, id_matches, "left_anti")
        # Include the file in the join key to limit skew: each key covers at most one file's rows.
        with_file_df = df.withColumn(
            "_origin", F.struct("_metadata.file_name", "_metadata.file_size")
        )
        file_matches = F.expr("_origin.file_name = _file AND _origin.file_size = _size")
        return with_file_df.join(
            self._hits, id_matches & file_matches, "left_anti"
        ).drop("_origin")


def _total_bytes_by_folder(files: StoredFiles) -> dict[str, int]:
    return {folder: sum(sizes.values()) for folder, sizes in files.items()}

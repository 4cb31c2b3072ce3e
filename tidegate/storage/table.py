"""A partitioned Parquet table that is updated by staging changes and then publishing them.

Spark writes the data once, to the table's hidden staging folder; publishing only renames folders.
A table supports a single writer at a time. This module only handles partition and file metadata
(names and sizes); row data stays in Spark.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, Self, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate.execution import create_local_df
from tidegate.storage.catalog import CatalogTable, TableMismatchError
from tidegate.storage.files import (
    SUCCESS_MARKER,
    FileSystem,
    run_concurrently,
    is_visible,
    escape_glob,
)
from tidegate.storage.ledger import CommitLog, Plan
from tidegate.storage.partitions import (
    key_fields,
    list_partitions,
    move_partitions,
    parse_partition_name,
    read_partitions,
)
from tidegate.storage.replacement import (
    RETIRED_FOLDER,
    replace_files,
    replace_folders,
    retire,
)
from tidegate.storage.scratch import ScratchSpace
from tidegate.storage.sized_writer import TARGET_FILE_BYTES, SizedWriter, is_small_file

# The name and size of each data file, by partition.
StoredFiles = Mapping[str, Mapping[str, int]]

# Stores properties that the layout does not reveal. Omitted if they match `_DEFAULT_PROPERTIES`.
_PROPERTIES_FILE = "_table.json"
_DEFAULT_PROPERTIES = {"is_versioned": False, "zone": "UTC"}

_FILE_COLUMNS = (
    StructType()
    .add("file_name", "string")
    .add("file_size", "long")
    .add("row_index", "long")
)
# The fixed schema of Spark's `binaryFile` source, which only opens files if `content` is read.
_FILE_LISTING_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("modificationTime", "timestamp")
    .add("length", "long")
    .add("content", "binary")
)


class StagedChange(TypedDict):
    """A JSON-serializable description of staged data and how to publish it.

    Partitions in `written` are moved from the staging `folder` to the table, while those in
    `withheld` remain staged. Partitions in `replaced` have all their existing data retired, and
    those in `marked` have their success marker restored. For partitions in `merged`, only the
    listed files are replaced.
    """

    table: str
    folder: str
    written: list[str]
    withheld: list[str]
    replaced: list[str]
    marked: list[str]
    merged: dict[str, list[str]]
    register: bool


class PartitionedTable:
    """A Parquet table at `path` with data `columns`, partitioned by the string columns `keys`.

    If a `catalog` entry is given, every published change keeps it in sync. `zone` is the time
    zone of time-based partition values.
    """

    is_versioned = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType | str,
        keys: Sequence[str],
        *,
        catalog: CatalogTable | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
        zone: str = "UTC",
    ):
        self.spark = spark
        self.scratch = ScratchSpace(spark, f"{path}/_staging")
        self.files: FileSystem = self.scratch
        self.path = self.files.qualified(path)
        self.columns = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self.keys = list(keys)
        self.schema = StructType([*self.columns, *key_fields(keys)])
        self.catalog = catalog
        self.target_bytes = target_bytes
        self.zone = zone
        self._writer = SizedWriter(self.scratch, keys, target_bytes)

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        name: str,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        **options: Any,
    ) -> Self:
        """Return the table at `path`, creating the catalog entry `name` if it does not exist.

        Raises an error if the catalog entry or existing files do not match the declaration.
        """
        catalog_table = CatalogTable(spark, name)
        table = cls(spark, path, columns, keys, catalog=catalog_table, **options)
        if is_registered := catalog_table.exists():
            catalog_table.check(columns, keys, table.path)
        else:
            table._check_stored_files()
        table._note_traits()
        if not is_registered:
            catalog_table.create(columns, keys, table.path)
        return table

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, target_bytes: int = TARGET_FILE_BYTES
    ) -> Self:
        """Load a table from the catalog by name. See also `versioned.open_table`."""
        catalog_table = CatalogTable(spark, name)
        columns = catalog_table.read().drop(*catalog_table.keys).schema
        properties = read_table_properties(spark, catalog_table.location)
        if properties["is_versioned"] != cls.is_versioned:
            raise TableMismatchError(
                f"{name} is {'not ' * cls.is_versioned}a versioned table"
            )
        options = {
            "catalog": catalog_table,
            "target_bytes": target_bytes,
            "zone": properties["zone"],
        }
        return cls(
            spark, catalog_table.location, columns, catalog_table.keys, **options
        )

    def partitions(self, predicate: Column | None = None) -> list[str]:
        """List the partitions in storage, optionally filtered by a predicate on their values."""
        names = list_partitions(self.files, self.path, self.keys)
        return names if predicate is None else self._matching(names, predicate)

    def dangling(self, predicate: Column) -> list[str]:
        """List the catalog partitions that match a predicate but have no folder in the table."""
        registered = self.catalog.partitions() if self.catalog else []
        return self._matching(
            sorted(set(registered).difference(self.partitions())), predicate
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) from storage, including unregistered ones."""
        selected_partitions = self.partitions() if partitions is None else partitions
        return read_partitions(
            self.spark,
            self.path,
            self.schema,
            self._folders(selected_partitions).values(),
        )

    def read_with_files(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the given files (default: all), adding `file_name`, `file_size` and `row_index`."""
        folders = self._folders(self.partitions()).values() if files is None else files
        return read_partitions(
            self.spark, self.path, self.schema, folders, _FILE_COLUMNS
        )

    def file_summary(self) -> DataFrame:
        """Compute `n_files`, `n_small` and `n_bytes` per partition from a Spark file listing."""
        folders = self._folders(self.partitions()).values()
        schema = StructType([*_FILE_LISTING_SCHEMA, *key_fields(self.keys)])
        files_df = read_partitions(
            self.spark, self.path, schema, folders, file_format="binaryFile"
        )
        return files_df.groupBy(*self.keys).agg(
            F.expr("count(*) AS n_files"),
            F.expr(f"count_if(2 * length < {self.target_bytes}) AS n_small"),
            F.expr("sum(length) AS n_bytes"),
        )

    def stored_files(self, partitions: Iterable[str]) -> StoredFiles:
        """Return data file names and sizes for the given partitions, omitting empty partitions."""
        folders = self._folders(self._existing(partitions))
        files_by_partition = run_concurrently(
            lambda name: self.files.data_files(self._at(folders[name])), folders
        )
        return {name: files for name, files in files_by_partition.items() if files}

    def retired_bytes(self) -> int:
        """Return the total size of the replaced and expired files archived in `_retired`."""
        return self.files.total_bytes(self._at(RETIRED_FOLDER))

    def mark(self, partitions: Iterable[str]) -> None:
        """Create or refresh the success markers of the given partitions."""
        run_concurrently(
            lambda name: self.files.touch(self._at(name, SUCCESS_MARKER)), partitions
        )

    def marked(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List the partitions that have a success marker, optionally limited to `partitions`."""
        selected_partitions = self.partitions() if partitions is None else partitions
        marker_status = run_concurrently(
            lambda name: self.files.exists(self._at(name, SUCCESS_MARKER)),
            selected_partitions,
        )
        return [name for name, has_marker in marker_status.items() if has_marker]

    def register(self, partitions: Iterable[str]) -> None:
        """Register partitions in the catalog, if the table has a catalog entry."""
        if self.catalog:
            self.catalog.add_partitions(partitions)

    def stage(
        self,
        df: DataFrame,
        *,
        replacing: Iterable[str] = (),
        withholding: Iterable[str] = (),
        raw_bytes: Mapping[str, int] | int | None = None,
        stored_bytes: Mapping[str, int] | None = None,
    ) -> StagedChange:
        """Write a DataFrame to a staging folder hidden from readers, matching columns by name.

        Publishing overwrites the partitions in `replacing` and appends to all others. Partitions
        in `withholding` remain staged. Passing size hints (see `SizedWriter.write`) avoids an
        extra scan of the data.
        """
        keys = [F.expr(f"nullif(`{key}`, '') AS `{key}`") for key in self.keys]
        folder = self._writer.write(
            df.select(*self.columns.names, *keys),
            raw_bytes=raw_bytes,
            stored_bytes=stored_bytes,
        )
        withheld = set(withholding)
        return self.change_from(folder, lambda name: name not in withheld, replacing)

    def stage_append(
        self,
        df: DataFrame,
        existing_files: StoredFiles,
        *,
        raw_bytes: Mapping[str, int],
        stored_bytes: Mapping[str, int] | None = None,
        replacing: Iterable[str] = (),
        withholding: Iterable[str] = (),
    ) -> StagedChange:
        """Like `stage`, but also compact the small files in `existing_files` with the new rows.

        Full-size files are not rewritten, so the cost of an append is independent of partition size.
        """
        fully_rewritten_partitions = []
        files_to_compact = {}
        stored_sizes = Counter(stored_bytes)
        for partition, files in existing_files.items():
            rewritten_files = self._merged_on_append(files)
            stored_sizes[partition] += sum(files[name] for name in rewritten_files)
            if len(rewritten_files) == len(files):
                fully_rewritten_partitions.append(partition)
            elif rewritten_files:
                files_to_compact[partition] = rewritten_files
        if compaction_paths := fully_rewritten_partitions + get_relative_file_paths(
            files_to_compact
        ):
            df = df.select(self.schema.names).unionByName(self.read(compaction_paths))
        change = self.stage(
            df,
            replacing=[*replacing, *fully_rewritten_partitions],
            withholding=withholding,
            raw_bytes=raw_bytes,
            stored_bytes=stored_sizes,
        )
        return change | {"merged": files_to_compact}

    def change_from(
        self,
        folder: str,
        publishes: Callable[[str], bool],
        replacing: Iterable[str] = (),
    ) -> StagedChange:
        """Build a change that publishes the staged partitions for which `publishes` is true."""
        staged_partitions = list_partitions(self.files, folder, self.keys)
        replaced = self._existing(replacing)
        return StagedChange(
            table=self.path,
            folder=folder,
            written=[name for name in staged_partitions if publishes(name)],
            withheld=[name for name in staged_partitions if not publishes(name)],
            replaced=replaced,
            marked=self.marked(replaced),
            merged={},
            register=True,
        )

    def publish(self, change: StagedChange) -> None:
        """Make a staged change visible to readers. Safe to retry after a crash until it completes."""
        staging_folder = change["folder"]
        written = set(change["written"])
        replaced = change["replaced"]
        replace_folders(
            self.scratch, staging_folder, self.path, written.intersection(replaced)
        )

        def replace_compacted_files(name: str) -> None:
            replace_files(
                self.scratch,
                f"{staging_folder}/{name}",
                self.path,
                name,
                change["merged"][name],
            )

        run_concurrently(replace_compacted_files, change["merged"])
        added = written.difference(replaced, change["merged"])
        move_partitions(
            self.files, staging_folder, self.path, added, staying=change["withheld"]
        )
        self.drop([name for name in replaced if name not in written])
        self.mark(written.intersection(change["marked"]))
        if change["register"]:
            self.register(change["written"])
        if self.catalog and (replaced or change["merged"]):
            self.catalog.refresh()

    def drop(self, partitions: Sequence[str]) -> None:
        """Drop partitions from the catalog, then retire their data.

        Managed tables keep the empty partitions registered, as dropping them would delete the files.
        """
        if partitions and self.catalog and not self.catalog.is_managed:
            self.catalog.drop_partitions(partitions)
        self._retire(partitions)

    def append(self, df: DataFrame) -> None:
        """Append a DataFrame in a single commit."""
        TableEdit(self).commit(self.stage(df))

    def _retire(self, partitions: Sequence[str]) -> None:
        retire(self.scratch, self.path, partitions)

    def _matching(self, partitions: Iterable[str], predicate: Column) -> list[str]:
        rows = [(*parse_partition_name(name).values(), name) for name in partitions]
        partitions_df = create_local_df(
            self.spark, rows, StructType(key_fields([*self.keys, "_name"]))
        )
        return [row["_name"] for row in partitions_df.filter(predicate).collect()]

    def _merged_on_append(self, file_sizes: Mapping[str, int]) -> list[str]:
        return [
            name
            for name, size in file_sizes.items()
            if is_small_file(size, self.target_bytes)
        ]

    def _note_traits(self) -> None:
        declared = {name: getattr(self, name) for name in _DEFAULT_PROPERTIES}
        if (
            not self.files.exists(self._at(_PROPERTIES_FILE))
            and declared != _DEFAULT_PROPERTIES
        ):
            self.files.create_text(self._at(_PROPERTIES_FILE), json.dumps(declared))
        if (actual := read_table_properties(self.spark, self.path)) != declared:
            raise TableMismatchError(
                f"{self.path} is a table with {actual}, not {declared}"
            )

    def _existing(self, partitions: Iterable[str]) -> list[str]:
        return list_partitions(self.files, self.path, self.keys, among=partitions)

    def _folders(self, partitions: Iterable[str]) -> dict[str, str]:
        """Map each partition to its data folder, relative to the table root."""
        return {name: name for name in partitions}

    def _at(self, *segments: str) -> str:
        return "/".join([self.path, *segments])

    def _check_stored_files(self) -> None:
        """Validate one partition's folder layout and file schema against the declaration."""
        folder = self.path
        for key in self.keys:
            name = max(filter(is_visible, self.files.names(folder)), default=None)
            if name is None:
                return
            if not name.startswith(f"{key}="):
                raise TableMismatchError(f"{folder} holds {name}, not folders by {key}")
            folder = f"{folder}/{name}"
        if any(map(is_visible, self.files.names(folder))):
            reader = self.spark.read.option("recursiveFileLookup", self.is_versioned)
            actual = set(reader.parquet(escape_glob(folder)).dtypes)
            declared = {
                (field.name, field.dataType.simpleString()) for field in self.columns
            }
            if not actual <= declared:
                raise TableMismatchError(
                    f"{folder} has the columns {sorted(actual - declared)}"
                )


def read_table_properties(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the `is_versioned` and `zone` properties of the table at `path`."""
    fs = FileSystem(spark, path)
    properties_path = f"{path}/{_PROPERTIES_FILE}"
    return (
        json.loads(fs.read_text(properties_path))
        if fs.exists(properties_path)
        else _DEFAULT_PROPERTIES
    )


def get_relative_file_paths(
    files_by_partition: Mapping[str, Iterable[str]],
) -> list[str]:
    """Convert file names grouped by partition to paths relative to the table root."""
    return [
        f"{partition}/{name}"
        for partition in files_by_partition
        for name in files_by_partition[partition]
    ]


class TableEdit:
    """A one-off, crash-recoverable change to a table and any side tables.

    Creating an edit completes the previous one if it was interrupted, so create it before reading.
    `last_note` holds the `note` committed with the previous edit.
    """

    def __init__(self, table: PartitionedTable, *side_tables: PartitionedTable):
        self._tables = {tbl.path: tbl for tbl in (table, *side_tables)}
        self._ledger = CommitLog(table.spark, f"{table.path}/_edits", self._publish)
        self.last_note = (self._ledger.recover() or {}).get("note")

    def commit(self, *changes: StagedChange, note: Any = None) -> None:
        """Publish all staged changes. If interrupted, the table's next edit completes them."""
        self._ledger.commit({"changes": changes, "note": note})
        for change in changes:
            self._tables[change["table"]].scratch.discard(change["folder"])

    def _publish(self, plan: Plan) -> None:
        for change in plan["changes"]:
            if change["table"] not in self._tables:
                raise RuntimeError(
                    f"first repeat the interrupted job that edits {change['table']}"
                )
            self._tables[change["table"]].publish(change)

"""A versioned table whose partitions stay readable while they are being overwritten."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import SparkSession

from tidegate.storage.catalog import CatalogTable
from tidegate.storage.files import run_concurrently
from tidegate.storage.replacement import retire
from tidegate.storage.sized_writer import TARGET_FILE_BYTES, is_small_file
from tidegate.storage.table import StagedChange, PartitionedTable, read_table_properties

_VERSION_PREFIX = "version="

# File count that triggers compaction of a partition whose data would fit in one small file.
_COMPACTION_FILE_THRESHOLD = 16


class VersionedChange(StagedChange):
    """A staged change that also records the target version folder of each written partition."""

    versions: dict[str, str]


class VersionedTable(PartitionedTable):
    """A catalog table that never modifies a file that a reader may have listed.

    A partition's files are stored in `<partition>/version=<n>`. Late rows are appended there as a
    separate file. Operations that replace files, such as compaction, write the next version and
    update the catalog location only once it is complete. Queries through the catalog therefore
    never miss a committed row, however long they run. Old versions are retained until
    `retire_versions` is called.
    """

    is_versioned = True

    def change_from(
        self,
        folder: str,
        publishes: Callable[[str], bool],
        replacing: Iterable[str] = (),
    ) -> VersionedChange:
        change = super().change_from(folder, publishes, replacing)
        current = self._folders(change["written"])
        replaced = set(change["replaced"])
        version_numbers = {
            name: int(current[name].rpartition("=")[2]) + (name in replaced)
            for name in current
        }
        versions = {
            name: f"{name}/{_VERSION_PREFIX}{version_numbers.get(name, 1):09d}"
            for name in change["written"]
        }
        return VersionedChange(**change, versions=versions)

    def publish(self, change: VersionedChange) -> None:
        folders = {
            name: self._at(version) for name, version in change["versions"].items()
        }
        replaced = set(change["replaced"])
        run_concurrently(
            lambda name: self.files.move_data(
                f"{change['folder']}/{name}", folders[name]
            ),
            folders,
        )
        self.catalog.point_partitions(folders, moved=sorted(replaced & set(folders)))
        self.drop(sorted(replaced - set(folders)))
        self.mark(set(folders).intersection(change["marked"]))

    def register(self, partitions: Iterable[str]) -> None:
        folders = {
            name: self._at(folder) for name, folder in self._folders(partitions).items()
        }
        self.catalog.point_partitions(folders, moved=[])

    def current_versions(self) -> dict[str, str]:
        """Return the version folder that a new query reads for each partition."""
        return self._folders(self.partitions())

    def retire_versions(self, keep: int = 2) -> list[str]:
        """Retire all but the latest `keep` versions per partition and return the retired folders.

        Retain enough versions for the slowest reader: a query fails if its version is retired.
        """
        if keep < 1:
            raise ValueError("the current version has to stay")
        return self._retire_superseded(self.partitions(), keep)

    def _retire(self, partitions: Sequence[str]) -> None:
        """Retire partitions, old versions first so a crash cannot make a stale version current."""
        self._retire_superseded(partitions, keep=1)
        retire(self.scratch, self.path, self._folders(partitions).values())
        super()._retire(partitions)

    def _retire_superseded(self, partitions: Iterable[str], keep: int) -> list[str]:
        listings = run_concurrently(self._versions, partitions)
        superseded = [
            folder for versions in listings.values() for folder in versions[:-keep]
        ]
        retire(self.scratch, self.path, superseded)
        return superseded

    def _merged_on_append(self, files: Mapping[str, int]) -> list[str]:
        is_small_partition = is_small_file(sum(files.values()), self.target_bytes)
        return (
            list(files)
            if is_small_partition and len(files) >= _COMPACTION_FILE_THRESHOLD
            else []
        )

    def _versions(self, partition: str) -> list[str]:
        names = self.files.names(self._at(partition))
        return [
            f"{partition}/{name}" for name in names if name.startswith(_VERSION_PREFIX)
        ]

    def _folders(self, partitions: Iterable[str]) -> dict[str, str]:
        listings = run_concurrently(self._versions, partitions)
        return {name: versions[-1] for name, versions in listings.items() if versions}


def open_table(
    spark: SparkSession, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> PartitionedTable:
    """Open a catalog table by name, using its declared versioning mode and time zone."""
    is_versioned = read_table_properties(spark, CatalogTable(spark, name).location)[
        "is_versioned"
    ]
    return (VersionedTable if is_versioned else PartitionedTable).named(
        spark, name, target_bytes
    )

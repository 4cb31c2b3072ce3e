"""Manage partitioned Parquet tables in the Spark session's catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tidegate.storage.files import FileSystem
from tidegate.storage.partitions import key_fields, parse_partition_name

_PARTITIONS_PER_STATEMENT = 500


class TableMismatchError(ValueError):
    """An existing table's columns, partition keys or location differ from the job's definition."""


class CatalogTable:
    """A catalog table identified by its qualified name. Only registered partitions are visible."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._quoted = _quote_qualified_name(name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._quoted)

    def create(self, columns: StructType, keys: Sequence[str], location: str) -> None:
        """Create an external table with no registered partitions."""
        self.spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self._quoted} "
            f"({_columns_ddl([*columns, *key_fields(keys)])}) USING parquet "
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, keys))}) {_location_clause(location)}"
        )

    def create_empty_view(
        self, columns: StructType, properties: Mapping[str, str]
    ) -> None:
        """Create an empty view with the given columns and properties, unless the name is in use."""
        properties_sql = ", ".join(
            f"{_quote_literal(name)} = {_quote_literal(properties[name])}"
            for name in properties
        )
        null_columns_sql = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            for field in columns
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._quoted} TBLPROPERTIES ({properties_sql}) "
            f"AS SELECT {null_columns_sql} WHERE false"
        )

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._quoted}").collect())

    def check(self, columns: StructType, keys: Sequence[str], location: str) -> None:
        """Raise `TableMismatchError` unless the table matches the given definition."""
        expected_fs = FileSystem(self.spark, location)
        actual_fs = FileSystem(self.spark, self.location)
        comparisons = {
            "columns": (
                _columns_ddl(self.read().schema),
                _columns_ddl([*columns, *key_fields(keys)]),
            ),
            "partition keys": (self.keys, list(keys)),
            "location": (
                actual_fs.qualified(self.location),
                expected_fs.qualified(location),
            ),
        }
        for attribute, (actual, expected) in comparisons.items():
            if actual != expected:
                raise TableMismatchError(
                    f"{self.name} has the {attribute} {actual}, not {expected}"
                )

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add any missing columns to the table. They read as null from existing files."""
        existing_columns = self.read().columns
        if missing := [field for field in fields if field.name not in existing_columns]:
            self.spark.sql(
                f"ALTER TABLE {self._quoted} ADD COLUMNS ({_columns_ddl(missing)})"
            )

    @property
    def keys(self) -> list[str]:
        """The names of the partition columns."""
        labels = [label for label, _ in self._description]
        if "# col_name" not in labels:
            return []
        start = labels.index("# col_name") + 1
        return labels[start : labels.index("", start)]

    @property
    def location(self) -> str:
        return dict(self._description)["Location"]

    @property
    def is_managed(self) -> bool:
        """Whether this is a managed table, where dropping a partition also deletes its files."""
        return dict(self._description)["Type"] == "MANAGED"

    @cached_property
    def _description(self) -> list[tuple[str, str]]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._quoted}").collect()
        return [(row.col_name, row.data_type) for row in rows]

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self._quoted)

    def read(self) -> DataFrame:
        self.refresh()
        return self.spark.table(self._quoted)

    def partitions(self) -> list[str]:
        """Return the sorted names of the registered partitions."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self._quoted}").collect()
        return sorted(row.partition for row in rows)

    def add_partitions(self, partitions: Iterable[str]) -> None:
        """Register partitions at their default locations, skipping those already registered."""
        self._alter("ADD IF NOT EXISTS", " ", map(_partition_spec, partitions))

    def point_partitions(
        self, locations: Mapping[str, str], moved: Iterable[str]
    ) -> None:
        """Register partitions at the given locations and update the location of `moved` ones."""
        clauses = (
            f"{_partition_spec(name)} {_location_clause(location)}"
            for name, location in locations.items()
        )
        self._alter("ADD IF NOT EXISTS", " ", clauses)
        for name in moved:
            self.spark.sql(
                f"ALTER TABLE {self._quoted} {_partition_spec(name)} SET {_location_clause(locations[name])}"
            )

    def drop_partitions(self, partitions: Iterable[str]) -> None:
        """Drop partitions from an external table without deleting their files."""
        if self.is_managed:
            raise ValueError(
                f"{self.name} is managed: dropping partitions would delete its files"
            )
        self._alter("DROP IF EXISTS", ", ", map(_partition_spec, partitions))

    def _alter(self, action: str, separator: str, clauses: Iterable[str]) -> None:
        for batch in batched(clauses, _PARTITIONS_PER_STATEMENT):
            self.spark.sql(
                f"ALTER TABLE {self._quoted} {action} {separator.join(batch)}"
            )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    # Spark substitutes ${...} variables in SQL text, so the dollar sign must be escaped too.
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _location_clause(location: str) -> str:
    return f"LOCATION {_quote_literal(location)}"


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )


def _partition_spec(partition: str) -> str:
    pairs = parse_partition_name(partition).items()
    return f"PARTITION ({', '.join(f'{_quote_identifier(k)} = {_quote_literal(v)}' for k, v in pairs)})"

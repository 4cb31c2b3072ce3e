"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegate.plans.plain_sql import with_views
from tidegate.sources.datasets import SCHEMAS, table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against a dataset's tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Return the rows of a query that may use the shared views.

    Timestamps are converted to epoch microseconds.
    """
    return to_row_tuples(run_sql(data_dir, with_views(statement)))


def to_row_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps converted to epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    actual_counts, expected_counts = (
        Counter(rows if isinstance(rows, list) else to_row_tuples(rows))
        for rows in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} extra rows like {list(extra)[:3]}, "
        f"{missing.total()} missing rows like {list(missing)[:3]}"
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_names_and_types(actual) == _column_names_and_types(expected)
    assert_same_rows(to_row_tuples(actual), to_row_tuples(expected))


def _column_names_and_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]

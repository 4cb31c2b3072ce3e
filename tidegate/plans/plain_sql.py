"""Reference DuckDB queries that define each plan's expected result over a dataset's tables.

Each query is stored next to its plan, in a file named after the plan. It can reference the views
defined by the SQL files in this directory, which are prepended as CTEs when it is loaded.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

# In dependency order: each view may reference those listed before it.
_VIEWS = (
    "stream_text",
    "ad_objects",
    "device_objects",
    "stream_objects",
    "ad_messages",
    "device_messages",
    "ad_events",
    "device_events",
    "named_records",
    "archive_lines",
    "line_objects",
    "ad_history",
    "device_history",
    "listed_files",
)

# Maps each view defined by `json_objects.sql` to the relation whose payloads it parses.
_PARSED_VIEW_SOURCES = {
    "ad_objects": "ad_topic",
    "device_objects": "device_topic",
    "stream_objects": "stream_text",
    "line_objects": "archive_lines",
}


def plain_sql(plan: Callable) -> str | None:
    """Return a plan's reference query, or None if its result cannot be expressed in SQL."""
    sql_file = files(plan.__module__.rpartition(".")[0]) / f"{plan.__name__}.sql"
    return with_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_views(statement: str) -> str:
    """Prepend the views that a statement depends on as CTEs."""
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{_get_view_definition(name)})")
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"


def _get_view_definition(view: str) -> str:
    file_name = "json_objects" if view in _PARSED_VIEW_SOURCES else view
    sql = (files(__package__) / f"{file_name}.sql").read_text("utf-8")
    return sql.replace("FROM payloads", f"FROM {_PARSED_VIEW_SOURCES.get(view)}")

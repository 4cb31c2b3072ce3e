"""Parse storage listing paths of the form `<sink>/<partition folders>/<file>`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_sink_name(path: Column | str) -> Column:
    """Return the first path segment."""
    return F.substring_index(path, "/", 1)


def strip_sink_prefix(path: Column | str) -> Column:
    """Return the path after the first slash, or null if there is no slash."""
    slash_position = F.instr(path, "/")
    return F.when(slash_position > 0, F.substr(path, slash_position + 1))


def get_file_name(path: Column | str) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def get_parent_folder(path: Column | str) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(get_file_name(path)) - 1)


def is_hidden(path: Column | str) -> Column:
    """Check whether any segment starts with `.` or `_`, which makes readers skip the path."""
    rooted_path = F.concat(F.lit("/"), path)
    return rooted_path.contains("/.") | rooted_path.contains("/_")


def parse_partition_values(
    partition_name: Column | str, keys: Sequence[str]
) -> dict[str, Column]:
    """Extract the partition values from a name like `logday=2024-01-31/h=23`.

    All values are empty strings unless the name has exactly the given keys.
    """
    pattern = r"\A" + "/".join(f"{key}=([^/]*)" for key in keys) + r"\z"
    return {
        key: F.regexp_extract(partition_name, pattern, group_index)
        for group_index, key in enumerate(keys, start=1)
    }

"""Encode data values as safe folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File systems limit names to 255 bytes, which must fit both the `key=` prefix and the value.
MAX_KEY_LENGTH = 30
_MAX_PLAIN_LENGTH = 220
# Lower, because Spark's writer escapes each percent sign again when staging files.
_MAX_ESCAPED_LENGTH = 120
_READABLE_PREFIX_LENGTH = 48

# Plain names that Spark would interpret as a null value or a file that is still being copied.
_RESERVED_NAME_PATTERN = r"(\A__HIVE_DEFAULT_PARTITION_|\._COPYING)_\z"
_PLAIN_NAME_PATTERN = rf"\A[A-Za-z0-9_.-]{{1,{_MAX_PLAIN_LENGTH}}}\z"


def encode_folder_name(value: Column) -> Column:
    """Encode a string as a collision-free folder name component.

    Plain names are unchanged and others are percent-encoded. An empty string becomes `~empty`.
    An overlong value is truncated and suffixed with `~` and the SHA-256 of the full value;
    percent-encoded values never contain `~`. Nulls are preserved.
    """
    escaped = F.url_encode(value)
    for character, escape_sequence in (("+", "%20"), ("*", "%2A")):
        escaped = F.replace(escaped, F.lit(character), F.lit(escape_sequence))
    hashed_name = F.concat(
        F.left(escaped, F.lit(_READABLE_PREFIX_LENGTH)), F.lit("~"), F.sha2(value, 256)
    )
    return (
        F.when(value.rlike(_PLAIN_NAME_PATTERN), _escape_reserved_name(value))
        .when(value == "", "~empty")
        .when(F.length(escaped) <= _MAX_ESCAPED_LENGTH, _escape_reserved_name(escaped))
        .otherwise(hashed_name)
    )


def _escape_reserved_name(name: Column) -> Column:
    return F.when(
        name.endswith("_"), F.regexp_replace(name, _RESERVED_NAME_PATTERN, "$1%5F")
    ).otherwise(name)

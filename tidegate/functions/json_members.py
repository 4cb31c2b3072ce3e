"""Parse the top-level members of a JSON object while preserving their JSON types.

Parsing JSON into a string map loses the difference between `7` and `"7"`, so every string is
prefixed with a tag before parsing. A value that starts with the tag was a string; any other value
is the JSON text of a number, boolean, array or object. Adding the tag inside strings never affects
whether the payload is valid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Disable the non-standard JSON extensions that Spark's parser accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON string, possibly unterminated. Group 1 is everything after the opening quote.
STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

_LEADING_PLAIN_MEMBER_PATTERN = (
    r'\G([{,] ?"[^"\\]*+": ?)(?:(")[^"\\\x00-\x1f]*+"|([1-9])[0-9]*+)'
)
_STRING_TAG = "s"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"

# Group 2 is the next unquoted number with a fraction or exponent; group 1 is the text before it.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)(-?\d++[.eE][\d.eE+-]*+)'
)
# Two Unicode noncharacters, which are reserved for internal use by applications.
_DECIMAL_MARKER = "\ufdd0\ufdef"


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode UTF-8, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return F.make_valid_utf8(raw_bytes.cast("string"))


def parse_members(payload: Column | str) -> Column:
    """Parse the leading JSON object into a map of tagged members, keeping duplicate keys.

    Returns null if the payload does not start with a valid object.
    """
    tagged = F.regexp_replace(payload, STRING_TOKEN_PATTERN, f'"{_STRING_TAG}$1')
    return F.from_json(tagged, "map<string, string>", STRICT_JSON_OPTIONS)


def quote_decimals(payload: Column | str) -> Column:
    """Wrap decimals in marked strings so that parsers do not round them to doubles."""
    return F.regexp_replace(payload, _NEXT_DECIMAL_PATTERN, f'$1"{_DECIMAL_MARKER}$2"')


def unquote_decimals(value: Column) -> Column:
    """Restore the original decimal literals in a value processed by `quote_decimals`."""
    return F.regexp_replace(value, f'"?{_DECIMAL_MARKER}([^"]*+)"?', "$1")


def normalize_leading_values(payload: Column | str) -> Column:
    """Empty the strings and truncate the numbers to one digit in a payload's leading values.

    This reduces payload cardinality while preserving member names, types and JSON validity.
    """
    return F.regexp_replace(payload, _LEADING_PLAIN_MEMBER_PATTERN, "$1$2$2$3")


def get_member(members: Column | str, name: str) -> Column:
    """Return the tagged value of the last member called `name`, or null if missing or null."""
    position_from_end = F.array_position(
        F.reverse(F.map_keys(members)), _STRING_TAG + name
    )
    return F.get(
        F.map_values(members), (F.size(members) - position_from_end).cast("int")
    )


def string_content(value: Column) -> Column:
    """Strip the tag from a member name or string value. Returns null for other types."""
    return F.when(
        value.startswith(_STRING_TAG), F.substr(value, F.lit(len(_STRING_TAG) + 1))
    )


def parse_exact_integer(text: Column, integer_type: DataType) -> Column:
    """Parse digits with an optional minus sign. Returns null for other input or on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def json_type(value: Column) -> Column:
    """Return a tagged value's type: null, string, object, array, boolean, integer or decimal."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(_INTEGER_PATTERN), "integer")
        .otherwise("decimal")
    )

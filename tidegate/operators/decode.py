"""Decode JSON payloads under an error policy. All of it works on batches and streams alike.

A message is *good* if its payload begins with a complete standard JSON object in which each
declared integer field is absent, null or an unquoted integer that fits. Unknown fields and text
after the object are ignored, and of a repeated field the last counts. A good message is *timed* if
its time field gives an event time in the years 1 to 9999.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from operator import or_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from tidegate.execution import column, with_column_evaluated_once
from tidegate.functions.clock import event_time
from tidegate.functions.json_members import (
    STRICT_JSON_OPTIONS,
    parse_exact_integer,
    get_member,
    parse_members,
    string_content,
    decode_utf8,
    quote_decimals,
    unquote_decimals,
)
from tidegate.sources.formats import MessageFormat, working_name

# The values of the `problem` column: first those of bad messages, then those of untimed ones.
EMPTY = "empty"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"
NO_TIME, TIME_RANGE = "no_time", "time_range"
BAD_MESSAGE_REASONS = (EMPTY, NOT_OBJECT, WRONG_TYPE)

# What stands in every field of a record that could not be decoded.
SENTINEL = "error"

MALFORMED_MESSAGE = "malformed message at"

_MIN_EPOCH_MICROS = 10**15
_OBJECT_CANDIDATE_PATTERN = r'\A\s*+\{\s*+"[^}]*+\}'
_CORRUPT_RECORD_COLUMN = "__unparsed"

# How the parser spells a decimal that it took for a double, alone or inside an array or object.
_REFORMATTED_DECIMAL_PATTERN = (
    r'(?s)\A(?:-?\d++\.\d++(?:E-?\d++)?\z|"-?Infinity"|[\[{].*(?:\d\.\d|Infinity))'
)


def decode(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add the declared fields and `problem` to every message, and `event_time` if it has a time.

    `problem` is null for a message that can be stored. The fields of a bad message are null. Each
    field has its `working_name`, so it cannot displace another column; see `declared_columns`.
    """
    parsing, outputs = _build_decode_columns(
        message_format, messages.sparkSession.sparkContext
    )
    rows = cast_payload_to_string(messages)
    for name, value in parsing.items():
        rows = with_column_evaluated_once(rows, name, value)
    rows = rows.withColumns(outputs).drop("_typed", "_members", "_exact")
    return _with_event_time(rows, message_format)


def declared_columns(fields: StructType) -> list[Column]:
    """The fields of a decoded message under their own names."""
    return [column(working_name(name)).alias(name) for name in fields.names]


@lru_cache(maxsize=32)
def _build_decode_columns(
    message_format: MessageFormat, context: SparkContext
) -> tuple[dict[str, Column], dict[str, Column]]:
    """The columns that parse a payload, each from those before it, and then the fields.

    Building them takes hundreds of calls to the JVM, so they are kept for as long as its `context`.
    """
    schema = StructType([*message_format.fields]).add(
        _CORRUPT_RECORD_COLUMN, StringType()
    )
    options = STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }
    # Only the few payloads that the typed parser refuses are parsed again, to learn why. That also
    # clears those whose mistyped field is repeated with a proper value.
    refused = F.isnotnull(f"_typed.{_CORRUPT_RECORD_COLUMN}")
    is_worth_parsing = refused & F.rlike("payload", F.lit(_OBJECT_CANDIDATE_PATTERN))
    reason = F.when(refused, _decode_error_reason("_members", message_format))
    parsing = {
        "_typed": F.from_json("payload", schema, options),
        "_members": F.when(is_worth_parsing, parse_members("payload")),
        "problem": F.nvl2("_typed", reason, F.lit(EMPTY)),
    }
    values = {name: F.col("_typed")[name] for name in message_format.fields.names}
    # So are those with a decimal in a text field, to keep its digits.
    if texts := message_format.text_fields:
        has_decimal = reduce(
            or_,
            (values[each.name].rlike(_REFORMATTED_DECIMAL_PATTERN) for each in texts),
        )
        exact = F.from_json(
            quote_decimals("payload"), StructType(texts), STRICT_JSON_OPTIONS
        )
        parsing["_exact"] = F.when(has_decimal, exact)
        for name in (each.name for each in texts):
            values[name] = F.nvl2(
                "_exact", unquote_decimals(F.col("_exact")[name]), values[name]
            )
    is_good = F.isnull("problem")
    return parsing, {
        working_name(name): F.when(is_good, value) for name, value in values.items()
    }


def cast_payload_to_string(messages: DataFrame) -> DataFrame:
    """The messages with a payload of bytes turned into text."""
    if isinstance(messages.schema["payload"].dataType, BinaryType):
        return messages.withColumn("payload", decode_utf8(F.col("payload")))
    return messages


def _decode_error_reason(
    members: Column | str, message_format: MessageFormat
) -> Column:
    """Why the message with those parsed members is bad; null if it is good."""
    any_mistyped = reduce(
        or_, check_type_mismatches(members, message_format).values(), F.lit(False)
    )
    return F.when(F.isnull(members), NOT_OBJECT).when(any_mistyped, WRONG_TYPE)


def check_type_mismatches(
    members: Column | str, message_format: MessageFormat
) -> dict[str, Column]:
    """For each integer field, whether it holds something else than null or a fitting integer."""
    values = {
        field: get_member(members, field.name)
        for field in message_format.integer_fields
    }
    return {
        field.name: F.isnotnull(value)
        & F.isnull(parse_exact_integer(value, field.dataType))
        for field, value in values.items()
    }


def event_time_error_reason(epoch_ms: str) -> Column:
    """Why a time field gives no event time; null if it gives one."""
    return F.when(F.isnull(epoch_ms), NO_TIME).when(
        event_time(epoch_ms).isNull(), TIME_RANGE
    )


def is_bad_message() -> Column:
    """Whether a decoded message is bad."""
    return F.expr(f"coalesce(problem IN {BAD_MESSAGE_REASONS}, false)")


def is_malformed() -> Column:
    """Whether a decoded message is bad for another reason than having no payload at all."""
    return is_bad_message() & F.isnotnull("payload")


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """The decoded messages without any problem."""
    return decoded.filter("problem IS NULL")


def decode_timestamped(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """The timed messages, decoded."""
    return filter_valid_messages(decode(messages, message_format))


def decode_strict(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Like `decode` for a topic, but a malformed message fails the query, naming its position."""
    complaint = F.format_string(
        f"{MALFORMED_MESSAGE} topic partition %d, offset %d: %s",
        "topic_partition",
        "topic_offset",
        "problem",
    )
    checked = F.when(is_malformed(), F.raise_error(complaint)).otherwise(
        F.col("problem")
    )
    return with_column_evaluated_once(
        decode(messages, message_format), "problem", checked
    )


def decode_with_sentinel(
    messages: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Like `decode` for a format of text fields, with the sentinel in those of a bad message."""
    bad = is_bad_message()
    names = map(working_name, message_format.fields.names)
    replaced = {name: F.when(bad, SENTINEL).otherwise(F.col(name)) for name in names}
    return decode(messages, message_format).withColumns(replaced)


def decode_with_repairs(
    messages: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Like `decode`, but quoted integers are accepted and times in microseconds are scaled down."""
    rows = decode(messages, MessageFormat(StructType(message_format.text_fields)))
    rows = with_column_evaluated_once(rows, "_members", parse_members(F.col("payload")))

    repaired, unrepairable = {}, F.lit(False)
    for field in message_format.integer_fields:
        value = get_member(F.col("_members"), field.name)
        number = parse_exact_integer(
            F.coalesce(string_content(value), value), field.dataType
        )
        unrepairable |= value.isNotNull() & number.isNull()
        if field.name == message_format.time_field:
            scaled = F.call_function("div", number, F.lit(1000))
            number = F.when(number >= _MIN_EPOCH_MICROS, scaled).otherwise(number)
        repaired[working_name(field.name)] = number
    repaired["problem"] = F.coalesce("problem", F.when(unrepairable, WRONG_TYPE))
    return _with_event_time(rows.withColumns(repaired).drop("_members"), message_format)


def _with_event_time(rows: DataFrame, message_format: MessageFormat) -> DataFrame:
    if message_format.time_field is None:
        return rows
    time_field = working_name(message_format.time_field)
    problem = F.coalesce("problem", event_time_error_reason(time_field))
    return rows.withColumns({"event_time": event_time(time_field), "problem": problem})

"""Profile producer payloads and report how each error policy would handle them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.execution import with_column_evaluated_once
from tidegate.functions.clock import DAY, HOUR, parse_iso_milliseconds, period_start
from tidegate.functions.json_members import (
    STRING_TOKEN_PATTERN,
    json_type,
    get_member,
    parse_members,
    string_content,
    normalize_leading_values,
)
from tidegate.functions.time_layout import HOURLY
from tidegate.operators.decode import (
    EMPTY,
    SENTINEL,
    WRONG_TYPE,
    cast_payload_to_string,
    decode,
    is_bad_message,
    is_malformed,
    check_type_mismatches,
)
from tidegate.sources.formats import DEVICE_RECORD, MessageFormat, producer_key_column
from tidegate.storage.scratch import materialize

# Applied in order, these mask values, keep punctuation and collapse consecutive similar members.
_SHAPE_REWRITES = (
    (STRING_TOKEN_PATTERN, '""'),
    (r"'[^']*+'", "''"),
    (
        r"\b(?!(?:null|true|false)\b)\p{L}[\p{L}\p{N}_]*+|\b\d++\p{L}[\p{L}\p{N}_]*+",
        "a",
    ),
    (r"-?\d[\d.]*+", "0"),
    (r"\s++", " "),
    (r"\A | \z| (?=[\]\[{}:,])|(?<=[\]\[{}:,]) ", ""),
    (r"a(?: a)++", "a"),
    (r"""((?:""|''):)[^,\]\[{}]*+(?:,\1[^,\]\[{}]++)*+""", "$1…"),
)

# Classify why a masked payload is not a valid JSON object. The first matching pattern is used.
_CAUSE_PATTERNS = {
    "single_quotes": r"\A\{'",
    "cut_off": r"\A\{(?!.*\}\z)",
    "broken_object": r"\A\{",
    "array": r"\A\[",
    "string": r'\A"',
    "markup": r"\A<",
    "scalar": r"\A(0|null|true|false)\z",
}


def strict_stops(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Return the first offset and count of strict decoding failures per topic partition.

    `n_good_before` counts the valid messages before the first failure. A null payload counts as
    neither valid nor fatal.
    """
    is_fatal = is_malformed()
    failure_stats = materialize(
        decode(messages, message_format.keeping())
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(is_fatal).alias("n_fatal"),
            F.min(F.when(is_fatal, F.col("topic_offset"))).alias("first_fatal_offset"),
        )
    )
    # Every non-null payload before the first failure is valid, so the second pass skips parsing.
    is_before_failure = F.expr(
        "first_fatal_offset IS NULL OR topic_offset < first_fatal_offset"
    )
    return (
        messages.join(failure_stats, "topic_partition")
        .groupBy(failure_stats.columns)
        .agg(
            F.count_if(is_before_failure & F.col("payload").isNotNull()).alias(
                "n_good_before"
            )
        )
    )


def count_sentinel_outcomes(records: DataFrame) -> DataFrame:
    """Count the raw device records per shard that are stored, replaced by the sentinel or dropped.

    `n_named_error` counts real records whose name collides with the sentinel's, and which are
    therefore written to the same folder.
    """
    checked_df = records.withColumn(
        "is_utf8", F.is_valid_utf8(F.col("payload").cast("string"))
    )
    is_dropped = ~is_bad_message() & F.col("name").isNull()
    return (
        decode(checked_df, DEVICE_RECORD.keeping("name"))
        .groupBy("shard_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(~F.col("is_utf8")).alias("n_invalid_utf8"),
            F.count_if(is_bad_message()).alias("n_sentinel"),
            F.count_if(is_dropped).alias("n_dropped"),
            F.count_if(F.col("name") == SENTINEL).alias("n_named_error"),
            F.count_if(~is_dropped).alias("n_stored"),
        )
    )


def _with_parsed_members(messages: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        cast_payload_to_string(messages), "members", parse_members(F.col("payload"))
    )


def field_states(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Count absent, null, empty and populated values in valid messages by field and arrival hour."""
    field_names = message_format.fields.names

    def count_states(name: str) -> Column:
        n_values = F.count(name)
        n_null = F.count_if(F.isnull(name) & F.array_contains("sent", name))
        n_empty = F.count_if(F.octet_length(name) == 0)
        return F.struct(
            F.lit(name).alias("field_name"),
            (F.count("*") - n_values - n_null).alias("n_absent"),
            n_null.alias("n_null"),
            n_empty.alias("n_empty"),
            (n_values - n_empty).alias("n_filled"),
        )

    # Reparse only rows with a null field, to distinguish explicit nulls from absent fields.
    has_null_field = reduce(or_, map(F.isnull, field_names))
    valid_df = decode(messages, message_format).filter(~is_bad_message())
    return (
        with_column_evaluated_once(
            valid_df, "sent", F.when(has_null_field, F.json_object_keys("payload"))
        )
        .groupBy(period_start("arrived_at", HOUR).alias("hour_start"))
        .agg(F.array(*map(count_states, field_names)).alias("fields"))
        .select("hour_start", F.inline("fields"))
    )


def observed_fields(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """List each top-level field and JSON type, when it was seen, and whether it is in the schema.

    Payloads that differ only in simple values are pre-aggregated, so each group is parsed once.
    """
    normalized_df = (
        cast_payload_to_string(messages)
        .groupBy(normalize_leading_values("payload").alias("payload"))
        .agg(
            F.count("*").alias("n_messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    field_names = F.map_keys("members")
    has_duplicate_keys = F.size(F.array_distinct(field_names)) < F.size(field_names)
    parsed_df = _with_parsed_members(normalized_df).withColumn(
        "backward", F.when(has_duplicate_keys, F.reverse(field_names))
    )
    is_last_occurrence = F.expr("array_position(backward, key) = size(backward) - pos")
    return (
        parsed_df.select("*", F.posexplode("members"))
        .filter(F.isnull("backward") | is_last_occurrence)
        .groupBy(
            string_content(F.col("key")).alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "is_declared", F.col("field_name").isin(message_format.fields.names)
        )
    )


def check_date_consistency(ad_events: DataFrame) -> DataFrame:
    """Compare the `date` string of timestamped ad events with `timestamp`, per hourly partition.

    Each event is counted in one category: its date is unparseable, an exact match, a different time
    on the partition's day, or on a different day.
    """
    parsed_date = F.col("stated")
    category = (
        F.when(parsed_date.isNull(), "n_unreadable")
        .when(F.unix_millis(parsed_date) == F.col("timestamp"), "n_equal")
        .when(
            period_start(parsed_date, DAY) == period_start("event_time", DAY),
            "n_same_day",
        )
        .otherwise("n_other_day")
    )
    categories = ["n_unreadable", "n_equal", "n_same_day", "n_other_day"]
    return (
        with_column_evaluated_once(
            ad_events, "stated", parse_iso_milliseconds(F.col("date"))
        )
        .withColumn("verdict", category)
        .groupBy(period_start("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(F.col("verdict") == name).alias(name) for name in categories),
        )
        .withColumns(HOURLY.values("hour"))
        .select(*HOURLY.keys, "n_rows", *categories)
    )


def payload_families(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Group invalid messages by `cause` and `shape`, with the shortest example and the top sender.

    For type mismatches, `shape` lists the mismatched fields and their types. Otherwise it is the
    full payload with its content masked, except that all truncated objects share one shape.
    """
    invalid_df = _with_parsed_members(
        decode(messages, message_format.keeping()).filter(is_bad_message())
    )
    masked_payload = F.col("payload")
    for pattern, replacement in _SHAPE_REWRITES:
        masked_payload = F.regexp_replace(masked_payload, pattern, replacement)

    problem = F.col("problem")
    members = F.col("members")
    cause = F.when(F.isnull("payload"), "missing").when(
        problem.isin(EMPTY, WRONG_TYPE), problem
    )
    for name, pattern in _CAUSE_PATTERNS.items():
        cause = cause.when(F.col("masked").rlike(pattern), name)
    mismatched_fields = [
        F.when(
            is_mismatch,
            F.concat(F.lit(f"{name}: "), json_type(get_member(members, name))),
        )
        for name, is_mismatch in check_type_mismatches(members, message_format).items()
    ]
    shape = (
        F.when(F.col("cause") == WRONG_TYPE, F.concat_ws(", ", *mismatched_fields))
        .when(F.col("cause") == "cut_off", "{…")
        .otherwise(F.coalesce("masked", F.lit("")))
    )
    sender_stats = (
        invalid_df.withColumn("masked", masked_payload)
        .withColumn("cause", cause.otherwise("text"))
        .withColumnRenamed(producer_key_column(messages.schema), "sender")
        .groupBy("cause", shape.alias("shape"), "sender")
        .agg(
            F.count("*").alias("n"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            F.min(F.struct(F.length("payload"), "payload")).alias("example"),
        )
    )
    top_sender = F.min(
        F.when(F.isnotnull("sender"), F.struct(-F.col("n"), "sender", "n"))
    )
    return sender_stats.groupBy("cause", "shape").agg(
        F.sum("n").alias("n_messages"),
        F.count("sender").alias("n_senders"),
        top_sender["sender"].alias("top_sender"),
        F.zeroifnull(top_sender["n"]).alias("top_sender_messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example")["payload"].alias("example"),
    )

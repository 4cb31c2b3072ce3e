from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tests import brute_force
from tests.compare import to_row_tuples
from tests.odd_data import NON_OBJECT_PAYLOADS
from tidegate.execution import create_local_df
from tidegate.functions.time_layout import MINUTELY
from tidegate.operators.decode import (
    cast_payload_to_string,
    decode,
    decode_strict,
    decode_with_repairs,
    decode_with_sentinel,
)
from tidegate.sources.formats import AD_EVENT, DEVICE_EVENT, DEVICE_RECORD


def make_messages_df(spark, payloads, payload_type="string") -> DataFrame:
    schema = f"topic_partition bigint, topic_offset bigint, payload {payload_type}"
    return create_local_df(
        spark, [(3, offset, payload) for offset, payload in enumerate(payloads)], schema
    )


def assert_matches_reference_decoder(spark, payloads):
    decoded_df = decode(make_messages_df(spark, payloads), AD_EVENT)
    actual = to_row_tuples(
        decoded_df.select("payload", *AD_EVENT.fields.names, "problem")
    )
    assert actual == [
        (payload, *brute_force.decoded(payload, AD_EVENT)) for payload in payloads
    ]


def test_edge_cases(spark):
    # Synthetic payloads, intentionally malformed.
    mistyped_values = [
        '"7"',
        '""',
        "1.0",
        "1e3",
        "true",
        "[1]",
        "{}",
        "2147483648",
        "-2147483649",
    ]
    timestamps = [
        0,
        -1,
        253402300799999,
        253402300800000,
        -62135596801000,
        2**63 - 1,
        -(2**63),
        2**63,
    ]
    assert_matches_reference_decoder(
        spark,
        [
            None,
            "",
            " \n",
            *NON_OBJECT_PAYLOADS,
            *(
                f'{{"uuid":"a","ad_type":{value},"timestamp":1}}'
                for value in mistyped_values
            ),
            *(f'{{"timestamp":{value}}}' for value in timestamps),
            '{"timestamp":1} trailing {"timestamp":2}',
            '{"Timestamp":1,"inner":{"timestamp":2}}',
            '{"timestamp":"x","timestamp":5}',
            '{"timestamp":5,"timestamp":"x"}',
            '{"timestamp":5,"timestamp":null}',
            '{"\\u0075uid":"\\u00e9\\n\\"","date":{"a": [1, null]},"_unparsed":"x","timestamp":1}',
            json.dumps({"uuid": '\\"' * 20_000, "ad_type": "7"}),
        ],
    )


_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.text('a7"\\ {}é', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["uuid", "timestamp"]), children, max_size=2),
    max_leaves=3,
)
_JSON_MEMBERS = st.lists(
    st.tuples(st.sampled_from([*AD_EVENT.fields.names, "x"]), _JSON_VALUES), max_size=5
)


@st.composite
def objects_that_may_lack_a_character(draw) -> str:
    text = (
        "{"
        + ",".join(
            f'"{name}": {json.dumps(value)}' for name, value in draw(_JSON_MEMBERS)
        )
        + "}"
    )
    drop_index = draw(st.integers(0, 2 * len(text)))
    return text[:drop_index] + text[drop_index + 1 :]


@settings(
    max_examples=25,
    deadline=None,
    database=None,
    derandomize=True,
    phases=["generate"],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(objects_that_may_lack_a_character(), min_size=60, max_size=60))
def test_random_payloads(spark, payloads):
    assert_matches_reference_decoder(spark, payloads)


def test_partition_is_derived_from_timestamp_not_date_field(spark):
    payload = '{"date":"2021-04-13T06:23:10.593Z","timestamp":1617171790593}'
    decoded_df = decode(make_messages_df(spark, [payload]), AD_EVENT)
    partition_values_df = decoded_df.select(
        "event_time", *MINUTELY.values("event_time").values()
    )
    assert to_row_tuples(partition_values_df) == [
        (1617171790_000000, "2021-03-31", "06", "23")
    ]


@pytest.mark.parametrize("payload", ["", "null", "[]", "{'ctime':1}", '{"ctime":"1"}'])
def test_strict_decoding_error_includes_partition_and_offset(spark, payload):
    with pytest.raises(Exception, match="topic partition 3, offset 1"):
        decode_strict(
            make_messages_df(spark, ['{"ctime":1}', payload]), DEVICE_EVENT
        ).collect()


def test_strict_decoding_allows_missing_payloads_and_timestamps(spark):
    decoded_df = decode_strict(make_messages_df(spark, [None, "{}"]), DEVICE_EVENT)
    assert to_row_tuples(decoded_df.select("problem")) == [("empty",), ("no_time",)]


def test_sentinel_replaces_only_unparseable_records(spark):
    raw_df = make_messages_df(
        spark, [b"null", b"", b'{"name":"a"}', b'{"Name":"a"}'], "binary"
    )
    records_df = decode_with_sentinel(raw_df, DEVICE_RECORD).select("deviceId", "name")
    assert to_row_tuples(records_df) == [
        ("error", "error"),
        ("error", "error"),
        (None, "a"),
        (None, None),
    ]


def test_invalid_utf8_replacement_matches_python(spark):
    # Synthetic payloads containing invalid UTF-8.
    payloads = [
        b"\xff\xfe",
        b"a\xe6\xb8b",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\x80",
    ]
    text_df = cast_payload_to_string(
        make_messages_df(spark, payloads, "binary")
    ).select("payload")
    assert to_row_tuples(text_df) == [
        (payload.decode(errors="replace"),) for payload in payloads
    ]


def test_repairs(spark):
    expected = {
        '{"ad_type":"-007","timestamp":"1730066400123"}': (-7, 1730066400123, None),
        '{"timestamp":1730066400123999}': (None, 1730066400123, None),
        '{"timestamp":"1730066400123999"}': (None, 1730066400123, None),
        '{"timestamp":999999999999999}': (None, 999999999999999, "time_range"),
        '{"ad_type":" 7"}': (None, None, "wrong_type"),
        '{"ad_type":"2147483648"}': (None, None, "wrong_type"),
        '{"ad_type":"7"}': (7, None, "no_time"),
    }
    repaired_df = decode_with_repairs(make_messages_df(spark, expected), AD_EVENT)
    assert to_row_tuples(repaired_df.select("ad_type", "timestamp", "problem")) == list(
        expected.values()
    )


def test_decimals_in_string_fields_are_preserved_verbatim(spark):
    numbers = [
        "1e999",
        "-1E+999",
        "12345678901234567890.123",
        "1.50",
        "-0.0",
        "1e-400",
        "2.5e3",
    ]
    values = [
        *numbers,
        *(f'[{number},"1.0 \\" 2e0",{{"k":{number}}},7,true]' for number in numbers),
    ]
    payloads = [
        f'{{"date":"3.10", "x":0.1, "uuid": {value} ,"timestamp":-5}} 1.0'
        for value in values
    ]
    decoded_df = decode(make_messages_df(spark, payloads), AD_EVENT).select(
        "uuid", "date", "timestamp"
    )
    assert to_row_tuples(decoded_df) == [(value, "3.10", -5) for value in values]
    assert_matches_reference_decoder(
        spark, ['{"uuid":1.5,"date":01.5}', '{"uuid":1.5,"timestamp":1.0}']
    )

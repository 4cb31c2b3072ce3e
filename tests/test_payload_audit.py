"""Tests for payload audit reports. The malformed payloads are synthetic."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tests.logs import utc_time
from tests.odd_data import NON_OBJECT_PAYLOADS
from tidegate.execution import create_local_df
from tidegate.operators import payload_audit
from tidegate.sources.formats import AD_EVENT, TOPIC_MESSAGE


def make_messages_df(spark, payloads):
    rows = [
        (0, offset, utc_time("12:00"), "sender", payload)
        for offset, payload in enumerate(payloads)
    ]
    return create_local_df(spark, rows, TOPIC_MESSAGE)


def test_malformed_payloads_differing_only_in_content_are_grouped_together(spark):
    payloads_by_cause = {
        "cut_off": ['{"uuid":"a', '{"uuid":"b","ad_type":1'],
        "single_quotes": ["{'uuid': 'a'}", "{'uuid':'bb','ad_type':12}"],
        "wrong_type": ['{"ad_type":"1"}', '{"uuid":"a","ad_type":"22"}'],
        "text": ["timeout after 5 ms", "no answer within 300 seconds"],
        "markup": ["<h1>502 Bad Gateway</h1>", "<h1>503 Service Unavailable</h1>"],
    }
    payloads = [
        "{}",
        *(payload for family in payloads_by_cause.values() for payload in family),
    ]
    actual_df = payload_audit.payload_families(
        make_messages_df(spark, payloads), AD_EVENT
    )
    assert_same_rows(
        actual_df.select("cause", "n_messages", "top_sender", "example"),
        [
            (cause, 2, "sender", family[0])
            for cause, family in payloads_by_cause.items()
        ],
    )


def test_value_masking_preserves_observed_types(spark):
    payloads = [
        '{"uuid":"7","ad_type":120,"x":12.5}',
        '{"uuid": "a\\",\\"y\\":\\"b", "ad_type": 99999999999999999999999, "x": 12e3} tail',
        '{"uuid":"","x":"first","x":[{"nested":1}]}',
        '{"uuid":"a","ad_type":12x}',
        '{"uuid":"raw\ttab"}',
        *NON_OBJECT_PAYLOADS,
    ]
    actual_df = payload_audit.observed_fields(
        make_messages_df(spark, payloads), AD_EVENT
    )
    assert_same_rows(
        actual_df.select("field_name", "json_type", "n_messages", "is_declared"),
        [
            ("uuid", "string", 3, True),
            ("ad_type", "integer", 2, True),
            ("x", "decimal", 2, False),
            ("x", "array", 1, False),
        ],
    )

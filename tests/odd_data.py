"""A small edge-case dataset for tests. All rows, including the corrupt payloads, are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

from tests.logs import (
    ad_payload,
    utc_time,
    device_payload,
    epoch_millis,
    record,
    write_parquet_atomically,
)
from tidegate.sources.datasets import SCHEMAS

MIB = 2**20

EDGE_CASE_NAMES = [
    "",
    " ",
    "error",
    "null",
    "..",
    "007",
    "7",
    "Ping",
    "ping",
    "a/b",
    "a%2Fb",
    "a=b",
    "a*",
    "a+b c",
    "{x}",
    'it\'s "so"',
    "two\nlines",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "_hidden",
    "~empty",
    "__HIVE_DEFAULT_PARTITION__",
    "x._COPYING_",
    "n" * 300,
    "n" * 301,
    "温" * 100,
]

NON_OBJECT_PAYLOADS = [
    "plain text",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"uuid":"a"}]',
    "{'uuid':'a'}",
    '{"uuid":"cut',
    '{"uuid":"a"',
    '{"uuid":"a",}',
    '{uuid:"a"}',
    '{"x":NaN}',
    '{"x":01}',
    '{"uuid":"raw\nbreak"}',
    '{"ad_type":"7","uuid":',
    '\N{BYTE ORDER MARK}{"uuid":"a"}',
]


def write_edge_case_data(output_dir: Path) -> str:
    tables = {
        "ad_topic": _ad_topic_rows(),
        "device_topic": _device_topic_rows(),
        "device_stream": _device_stream_rows(),
        "group_offsets": _group_offset_rows(),
        "ad_log": _ad_log_rows(),
        "device_log": _device_log_rows(),
        "file_listing": _file_listing_rows(),
        "catalog_partitions": _catalog_partition_rows(),
    }
    for name, rows in tables.items():
        write_parquet_atomically(output_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return str(output_dir)


def _to_topic_rows(messages: list[tuple[str, str | None]]) -> list[tuple]:
    """Assign messages round-robin to three partitions with arbitrary start offsets and offset gaps."""
    start_offsets = [0, 65_530, 2**40 - 4]
    return [
        (
            n % 3,
            start_offsets[n % 3] + n // 3 + n // 11 * 5,
            utc_time(arrival),
            f"k{n % 4}",
            payload,
        )
        for n, (arrival, payload) in enumerate(messages)
    ]


def _ad_topic_rows() -> list[tuple]:
    timestamp_ms = epoch_millis("22:01:30")
    edge_case_payloads = [
        None,
        "",
        " \t\r\n",
        *NON_OBJECT_PAYLOADS,
        "{}",
        f' {{"uuid":"","timestamp":{timestamp_ms},"ad_type":null}} and more',
        f'{{"uuid":7,"date":[1, {{"a": true}}],"ad_type_name":false,"timestamp":{timestamp_ms}}}',
        f'{{"UUID":"x","timestamp":"no","timestamp":{timestamp_ms},"deep":{{"uuid":"y"}}}}',
        f'{{"uuid":"q","ad_type":"-12","timestamp":"{timestamp_ms}"}}',
        f'{{"uuid":"micro","timestamp":{timestamp_ms}999}}',
        f'{{"uuid":"big","ad_type":2147483648,"timestamp":{timestamp_ms}}}',
        f'{{"uuid":"half","ad_type":1.5,"timestamp":{timestamp_ms}}}',
        '{"uuid":"before 1970","timestamp":-1999}',
        '{"uuid":"year 1","timestamp":-62135596800999}',
        '{"uuid":"year 0","timestamp":-62135596801000}',
    ]
    return _to_topic_rows(
        [
            ("22:00:00", ad_payload("22:00:00", "a", date="2024-10-27T22:00:00.000Z")),
            (
                "22:00:10",
                ad_payload("22:00:09.999", "b", date="2024-10-28T07:00:09.999+09:00"),
            ),
            ("22:00:10", ad_payload("22:00:09", None, date="2024-02-30T22:00:00.000Z")),
            (
                "22:01:10",
                ad_payload(
                    "22:01:05", "c", date="2024-10-26T22:00:00.000Z", placement="early"
                ),
            ),
            *(("22:01:40", payload) for payload in edge_case_payloads),
            ("22:09:00", ad_payload("22:00:09", None, date="2024-02-30T22:00:00.000Z")),
            ("23:59:59.999", ad_payload("23:59:58", "moved")),
            (
                "2024-10-28 00:00:00",
                ad_payload("22:00:00", "a", date="2024-10-27T22:00:00.000Z"),
            ),
            ("2024-10-28 00:00:00", ad_payload("23:59:59", "d", placement="")),
            (
                "2024-10-28 00:01:00",
                ad_payload("2024-10-28 00:01:05", "e", placement="feed"),
            ),
            (
                "2024-10-28 00:00:59",
                ad_payload("2024-10-28 00:00:30", "f", None, placement="feed"),
            ),
        ]
    )


def _device_topic_rows() -> list[tuple]:
    return _to_topic_rows(
        [
            ("2024-10-25 00:10", device_payload("2024-10-24 23:50", "old")),
            ("2024-10-26 22:30", device_payload("2024-10-26 22:30", "", "")),
            ("2024-10-26 23:30", device_payload("2024-10-26 23:30", None, None)),
            ("2024-10-26 23:31", None),
            ("2024-10-26 23:32", '{"deviceId":"no time","name":"a/b"}'),
            ("2024-10-26 23:33", '{"deviceId":"micro","ctime":1729985580000000}'),
            ("00:30", device_payload("00:30", "d1", "b")),
            ("00:30", device_payload("00:30", "d1", "a")),
            ("01:30", device_payload("01:30", "d2")),
            ("01:31", device_payload("2024-10-26 22:59:59.999", "d1")),
            ("02:59:00", device_payload("03:00:00", "d3")),
            ("02:59:00", device_payload("03:00:05", "fast")),
            ("02:59:01", device_payload("01:30", "d2")),
        ]
    )


def _device_stream_rows() -> list[tuple]:
    payloads = [
        *(record(name, f"D{n}") for n, name in enumerate(EDGE_CASE_NAMES)),
        *(
            record("hot", device_id)
            for device_id in ["a", "ab", "ab", "abc", "", None, "\U0001f600x"]
        ),
        *(record("hot", "long-common-beginning-" + suffix) for suffix in "xyzz"),
        record(None),
        b"",
        b"null",
        b'{"deviceId":"\xff\xfe","name":"cut \xe6\xb8"}',
        b'{"deviceId":"d",\r\n"name":"wrapped"}\r',
        b"\xef\xbb\xbf" + record("after a byte order mark"),
    ]
    start_time = utc_time("11:30")
    return [
        (
            f"shard/{n % 2}",
            10 * n,
            start_time + timedelta(minutes=n // 3 * 45),
            f"k{n % 3}",
            payload,
        )
        for n, payload in enumerate(payloads)
    ]


def _group_offset_rows() -> list[tuple]:
    return [
        ("ad_ingest", "ad_topic", 0, 9, utc_time("22:00")),
        ("ad_ingest", "ad_topic", 0, 2, utc_time("22:05")),
        ("ad_ingest", "ad_topic", 0, 2, utc_time("22:05")),
        ("ad_ingest", "ad_topic", 0, None, utc_time("22:05")),
        ("ad_ingest", "ad_topic", 1, 2**50, utc_time("22:00")),
        ("ad_ingest", "ad_topic", 77, 1, utc_time("22:00")),
        ("audit", "ad_topic", 1, 3, utc_time("22:00")),
        ("audit", "ad_topic", 2, None, utc_time("22:00")),
        ("audit", "device_topic", 0, 10, utc_time("22:00")),
        ("audit", "another_topic", 0, 1, utc_time("22:00")),
    ]


def _ad_log_rows() -> list[tuple]:
    day = "2024-10-27"
    return [
        ("a", None, 7, None, epoch_millis("22:00:00"), day, "22", "00", "f1"),
        ("twice", "x", 1, "n", epoch_millis("22:00:05"), day, "22", "00", "f1"),
        ("twice", "x", 1, "n", epoch_millis("22:00:05"), day, "22", "00", "f2"),
        ("moved", None, 7, None, epoch_millis("21:05:00"), day, "21", "05", "f1"),
        (None, None, None, None, epoch_millis("21:05:00"), day, "21", "5", "f1"),
        ("gone", None, 7, "", epoch_millis("22:30:00"), day, "22", "30", ""),
        ("", None, 7, None, None, day, "21", "05", "f3"),
        ("blank", None, 7, None, epoch_millis("21:05:00"), "", None, "", "f1"),
        ("no day", None, 7, None, 2**62, "2024-02-30", "24", "60", "f1"),
        (
            "escaped",
            None,
            7,
            None,
            epoch_millis("21:06:00"),
            "2024/10/27",
            "a=b*",
            "it's 5%",
            "f1",
        ),
    ]


def _device_log_rows() -> list[tuple]:
    baseline_rows = [
        (f"d{n}", "ping", epoch_millis(f"2024-10-{day} 00:30"), f"2024-10-{day}", "00")
        for day in (18, 19, 21, 23, 24)
        for n in range(day % 4 + 1)
    ]
    return [
        *baseline_rows,
        ("old", "ping", epoch_millis("2024-10-24 23:55"), "2024-10-24", "23"),
        ("", "", epoch_millis("2024-10-20 11:59"), "2024-10-20", "11"),
        (None, None, None, "2024-10-20", "12"),
        ("misfiled", "ping", -1, "2024-10-20", "22"),
        ("unpadded", "ping", epoch_millis("2024-10-21 01:00"), "2024-10-21", "1"),
        ("nowhere", "ping", 2**62, None, ""),
    ]


def _file_listing_rows() -> list[tuple]:
    minute_prefix = "ads/logday=2024-10-27/h=22/m="
    hour_prefix = "devices/logday=2024-10-27/h="
    return [
        (f"{minute_prefix}00/b", 64 * MIB, utc_time("22:01")),
        (f"{minute_prefix}00/a", 64 * MIB, utc_time("22:01")),
        (f"{minute_prefix}00/c", 0, utc_time("22:02")),
        (f"{minute_prefix}00/d", 1, utc_time("22:03")),
        (f"{minute_prefix}00/e", 300 * MIB, utc_time("22:04")),
        (f"{minute_prefix}00/f", 0, utc_time("22:05")),
        (f"{minute_prefix}00/.a.inprogress", 5, utc_time("21:00")),
        (f"{minute_prefix}01/a", 5, utc_time("22:02")),
        (f"{minute_prefix}02/_temporary/0/a", 5, utc_time("22:00:04")),
        (f"{minute_prefix}7/a", 5, utc_time("22:08")),
        (f"{minute_prefix}59/a", 5, utc_time("23:00:05")),
        (f"{hour_prefix}19/_SUCCESS", 0, utc_time("20:00")),
        (f"{hour_prefix}20/a", 9, utc_time("21:30")),
        (f"{hour_prefix}20/_SUCCESS", 0, utc_time("21:00")),
        (f"{hour_prefix}21/a", 9, utc_time("22:00")),
        (f"{hour_prefix}21/_SUCCESS", 0, utc_time("22:00")),
        (f"{hour_prefix}22/a", 9, utc_time("22:59")),
        (f"{hour_prefix}23/a", 9, utc_time("23:00")),
        (f"{hour_prefix}24/a", 9, utc_time("23:00")),
        ("devices/stray", 1, utc_time("10:00")),
        ("_trash/name=a/b", 1, utc_time("10:00")),
    ]


def _catalog_partition_rows() -> list[tuple]:
    partition_names = [
        f"logday=2024-10-27/h=22/m={minute}" for minute in ("00", "02", "7", "30")
    ]
    return [("ads", name, utc_time("23:00")) for name in partition_names]

from __future__ import annotations

from datetime import timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.compare import to_row_tuples
from tests.logs import utc_time
from tidegate.execution import create_local_df
from tidegate.functions.clock import MIN_EPOCH_SECOND, MAX_EPOCH_SECOND, event_time
from tidegate.functions.time_layout import DAILY, HOURLY, MINUTELY, get_layout_for_keys


def test_event_time_is_truncated_toward_zero(spark):
    expected = {
        -1999: ("1969-12-31", "23", "59"),
        -999: ("1970-01-01", "00", "00"),
        59_999: ("1970-01-01", "00", "00"),
        -62135596800999: ("0001-01-01", "00", "00"),
        253402300799999: ("9999-12-31", "23", "59"),
        253402300800000: (None, None, None),
        None: (None, None, None),
    }
    df = create_local_df(spark, [(ms,) for ms in expected], "ms bigint")
    result_df = df.select(*MINUTELY.values(event_time("ms")).values())
    assert to_row_tuples(result_df) == list(expected.values())


def test_partition_start_is_null_for_malformed_values(spark):
    values = [
        ("2024-02-29", "07", "05"),
        ("2024-02-30", "07", "05"),
        ("2024-2-29", "07", "05"),
        ("0000-01-01", "07", "05"),
        ("2024-02-29", "7", "05"),
        ("2024-02-29", "24", "00"),
        ("2024-02-29", "07", "60"),
        ("2024-02-29", "07", "05\n"),
        ("2024-02-29", None, "05"),
    ]
    partitions_df = create_local_df(spark, values, "logday string, h string, m string")
    start_times = to_row_tuples(partitions_df.select(F.unix_seconds(MINUTELY.start())))
    assert start_times == [(utc_time("2024-02-29 07:05").timestamp(),), *[(None,)] * 8]


@pytest.mark.parametrize(
    ("zone", "change"),
    [
        ("Europe/Berlin", "2024-10-27 01:00"),
        ("Europe/Berlin", "2024-03-31 01:00"),
        ("America/St_Johns", "2024-11-03 04:30"),
        ("Australia/Lord_Howe", "2024-04-06 15:00"),
    ],
)
@pytest.mark.parametrize(
    ("layout", "spelling"), [(HOURLY, "%Y-%m-%d %H"), (DAILY, "%Y-%m-%d")]
)
def test_local_partition_end_accounts_for_dst_transitions(
    spark, zone, change, layout, spelling
):
    step = timedelta(minutes=15)
    instants = [utc_time(change) + n * step for n in range(-12, 120)]
    names = [
        instant.astimezone(ZoneInfo(zone)).strftime(spelling) for instant in instants
    ]
    end_times = {
        name: (instant + step).timestamp()
        for name, instant in zip(names, instants, strict=True)
    }

    layout = layout.in_zone(zone)
    df = create_local_df(
        spark, [(instant,) for instant in instants[:24]], "t timestamp"
    )
    result_df = df.withColumns(layout.values("t")).select(
        F.concat_ws(" ", *layout.keys), F.unix_seconds(layout.end())
    )
    assert to_row_tuples(result_df) == [(name, end_times[name]) for name in names[:24]]


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York"])
def test_local_partition_end_is_defined_for_min_and_max_event_times(spark, zone):
    layout = HOURLY.in_zone(zone)
    df = create_local_df(
        spark, [(MIN_EPOCH_SECOND,), (MAX_EPOCH_SECOND,)], "second bigint"
    )
    partitions_df = df.withColumns(layout.values(F.timestamp_seconds("second")))
    for second, end in to_row_tuples(
        partitions_df.select("second", F.unix_seconds(layout.end()))
    ):
        assert second < end <= second + 3600


def test_rejects_unknown_time_zones_and_partition_keys():
    with pytest.raises(ValueError, match="Mars/Olympus"):
        HOURLY.in_zone("Mars/Olympus")
    with pytest.raises(ValueError, match="region"):
        get_layout_for_keys(["region"])

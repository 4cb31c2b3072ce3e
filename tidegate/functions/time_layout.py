"""Convert between timestamps and the time partition columns `logday`, `h` and `m`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegate.functions.clock import DAY, HOUR, MINUTE, parse_utc_datetime

# A UTC timestamp in the years 1 to 9999 can fall in year 0 or 10000 in local time.
_UTC_YEAR = r"(?!0000)\d{4}"
_LOCAL_YEAR = r"(\d{4}|\+10000)"


@dataclass(frozen=True)
class TimeLayout:
    """Partitioning by periods of `seconds` in time zone `zone`, using the string columns `keys`."""

    keys: tuple[str, ...]
    seconds: int
    zone: str = "UTC"

    def in_zone(self, zone: str) -> TimeLayout:
        """Return this layout in another time zone. A repeated DST hour maps to one partition."""
        try:
            ZoneInfo(zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone {zone!r}") from None
        return replace(self, zone=zone)

    def values(self, timestamp: Column | str) -> dict[str, Column]:
        """Return the partition values for a timestamp, formatted as yyyy-MM-dd, HH and mm."""
        local_seconds = self._wall_clock(timestamp)
        day = F.date_from_unix_date(F.floor(local_seconds / DAY).cast("int"))
        hour = F.floor(F.pmod(local_seconds, F.lit(DAY)) / HOUR)
        minute = F.floor(F.pmod(local_seconds, F.lit(HOUR)) / MINUTE)
        partition_values = [
            day.cast("string"),
            F.lpad(hour, 2, "0"),
            F.lpad(minute, 2, "0"),
        ]
        return dict(zip(self.keys, partition_values, strict=False))

    def start(self) -> Column:
        """Return the start time of a row's partition, or null unless its values parse strictly."""
        return self._instant(self._spelled_clock())

    def end(self) -> Column:
        """Return the latest end time of a row's partition, or null if its values are invalid."""
        local_end_seconds = self._spelled_clock() + self.seconds
        first_end = self._instant(local_end_seconds)
        if self.zone == "UTC":
            return first_end
        # When clocks are set back, the period may repeat under the next day's UTC offset.
        repeated_end_epoch = (
            F.unix_seconds(self._instant(local_end_seconds + DAY)) - DAY
        )
        is_repeated = (
            self._wall_clock(F.timestamp_seconds(repeated_end_epoch - 1))
            == local_end_seconds - 1
        )
        return F.greatest(
            first_end, F.when(is_repeated, F.timestamp_seconds(repeated_end_epoch))
        )

    def starts_within(self, start: str | datetime, end: str | datetime) -> Column:
        """Check whether a row's partition is valid and starts in the range `[start, end)`."""
        partition_start = self.start()
        return F.coalesce(
            (partition_start >= parse_utc_datetime(start))
            & (partition_start < parse_utc_datetime(end)),
            F.lit(False),
        )

    def _wall_clock(self, timestamp: Column | str) -> Column:
        local_time = (
            timestamp
            if self.zone == "UTC"
            else F.from_utc_timestamp(timestamp, self.zone)
        )
        return F.unix_seconds(local_time)

    def _instant(self, local_seconds: Column) -> Column:
        local_time = F.timestamp_seconds(local_seconds)
        return (
            local_time
            if self.zone == "UTC"
            else F.to_utc_timestamp(local_time, self.zone)
        )

    def _spelled_clock(self) -> Column:
        day, hour, minute = [*map(F.col, self.keys), F.lit("00"), F.lit("00")][:3]
        text = F.concat(day, F.lit(" "), hour, F.lit(":"), minute)
        parsed = F.concat(text, F.lit(":00Z")).try_cast("timestamp")
        year_pattern = _UTC_YEAR if self.zone == "UTC" else _LOCAL_YEAR
        return F.when(
            text.rlike(rf"\A{year_pattern}-\d\d-\d\d \d\d:\d\d\z"),
            F.unix_seconds(parsed),
        )


DAILY = TimeLayout(("logday",), DAY)
HOURLY = TimeLayout(("logday", "h"), HOUR)
MINUTELY = TimeLayout(("logday", "h", "m"), MINUTE)
LAYOUTS = {"day": DAILY, "hour": HOURLY, "minute": MINUTELY}


def get_layout_for_keys(keys: Sequence[str]) -> TimeLayout:
    """Return the time layout that matches the given partition columns."""
    for layout in LAYOUTS.values():
        if layout.keys == tuple(keys):
            return layout
    raise ValueError(
        f"the partition columns {list(keys)} are not those of a time layout"
    )

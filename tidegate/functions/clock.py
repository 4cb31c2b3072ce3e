"""Event time and time period helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# How far the watermark lags behind the maximum event time.
WATERMARK_DELAY_SECONDS = 5

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

_ISO_MILLISECONDS_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)\z"
)


def event_time(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating toward zero to whole seconds.

    Returns null outside the years 1 to 9999.
    """
    seconds = F.call_function("div", epoch_ms, F.lit(1000))
    return F.when(
        seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND),
        F.timestamp_seconds(seconds),
    )


def period_start_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the UTC period containing `timestamp`, in epoch seconds."""
    epoch_seconds = F.unix_seconds(timestamp)
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(period_seconds))


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round `timestamp` down to the start of its UTC period."""
    return F.timestamp_seconds(period_start_epoch(timestamp, period_seconds))


def parse_iso_milliseconds(text: Column) -> Column:
    """The instant spelled as 2024-01-31T23:59:59.999 plus `Z` or `+09:00`; null for other text."""
    return F.when(text.rlike(_ISO_MILLISECONDS_PATTERN), text.try_cast("timestamp"))


def parse_utc_datetime(value: str | datetime) -> datetime:
    """Convert an ISO string or datetime to a UTC datetime. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)

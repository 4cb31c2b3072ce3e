"""A topic as a typed table that SQL can query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidegate.functions.clock import WATERMARK_DELAY_SECONDS
from tidegate.operators.decode import declared_columns, is_bad_message
from tidegate.sources.formats import TOPIC_POSITION, MessageFormat


def select_valid_events(decoded: DataFrame, message_format: MessageFormat) -> DataFrame:
    """The position, fields and event time of each good message of a topic."""
    own = {*TOPIC_POSITION.names, "event_time"}
    if taken := [name for name in message_format.fields.names if name.lower() in own]:
        raise ValueError(f"a source table has a column {taken[0]} of its own")
    columns = [
        *TOPIC_POSITION.names,
        *declared_columns(message_format.fields),
        "event_time",
    ]
    return decoded.filter(~is_bad_message()).select(columns)


def register_source_table(
    events: DataFrame, name: str, watermark_delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> None:
    """Offer a stream with an `event_time` to the session's SQL under a name.

    Its watermark drops no row by itself; it lets windowed queries over the table close windows.
    """
    watermarked = events.withWatermark(
        "event_time", f"{watermark_delay_seconds} seconds"
    )
    watermarked.createOrReplaceTempView(name)

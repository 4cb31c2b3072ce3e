"""Event-level reconciliation between a source topic and its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.clock import event_time
from tidegate.operators.decode import decode_timestamped
from tidegate.sources.formats import MessageFormat


def find_delivery_mismatches(
    messages: DataFrame,
    table_df: DataFrame,
    message_format: MessageFormat,
    event_id_col: str,
) -> DataFrame:
    """Find events with fewer (`lost`) or more (`extra`) occurrences in the table than in the topic.

    Events are matched on a nullable ID and an exact timestamp. Only the overlapping time range is
    compared: from the topic's earliest arrival to the table's latest event time.
    """
    time_field = message_format.time_field
    event_ts = event_time(time_field)
    range_start = messages.agg(F.min("arrived_at")).scalar()
    range_end = table_df.agg(F.max(event_ts)).scalar()
    topic_df = decode_timestamped(messages, message_format.keeping(event_id_col))
    combined_df = topic_df.select(
        event_id_col, time_field, F.lit(True).alias("was_sent")
    ).union(table_df.select(event_id_col, time_field, F.lit(False)))
    return (
        combined_df.filter(event_ts.between(range_start, range_end))
        .groupBy(event_id_col, time_field)
        .agg(
            F.count_if("was_sent").alias("n_topic"),
            F.count_if(~F.col("was_sent")).alias("n_table"),
        )
        .filter("n_topic <> n_table")
        .withColumn("verdict", F.expr("if(n_table < n_topic, 'lost', 'extra')"))
    )

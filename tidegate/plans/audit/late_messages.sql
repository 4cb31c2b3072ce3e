SELECT topic_partition, topic_offset, uuid, event_time,
    max(event_time) OVER (
        PARTITION BY topic_partition ORDER BY topic_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 5 SECOND AS watermark,
    date_diff('second', event_time, watermark) AS seconds_late
FROM ad_events
QUALIFY event_time < watermark

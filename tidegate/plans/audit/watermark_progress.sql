WITH minutes AS (
    SELECT date_trunc('minute', arrival) AS minute_start, count(*) AS n_messages,
           max(event_time) AS max_event_time, list(event_time) AS times,
           max(max_event_time) OVER (ORDER BY minute_start) - INTERVAL 5 SECOND AS watermark
    FROM ad_events
    GROUP BY minute_start
)
SELECT minute_start, n_messages, max_event_time, watermark,
       len([moment FOR moment IN times IF moment < previous]) AS n_behind
FROM (SELECT *, lag(watermark) OVER (ORDER BY minute_start) AS previous FROM minutes)

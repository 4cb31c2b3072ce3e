WITH cells AS (
    SELECT topic_partition, date_trunc('minute', arrival) AS heard, max(event_time) AS newest
    FROM ad_events
    GROUP BY ALL
), standing AS (
    SELECT minute_start, topic_partition, max(newest) - INTERVAL 5 SECOND AS mark,
           max(heard) < minute_start - INTERVAL 4 MINUTE AS is_idle
    FROM (SELECT DISTINCT heard AS minute_start FROM cells) JOIN cells ON heard <= minute_start
    GROUP BY minute_start, topic_partition
)
SELECT minute_start, min(mark) AS watermark_all,
       first(topic_partition ORDER BY mark, topic_partition) AS slowest_partition,
       count(*) FILTER (is_idle) AS n_idle, min(mark) FILTER (NOT is_idle) AS watermark_active
FROM standing
GROUP BY minute_start

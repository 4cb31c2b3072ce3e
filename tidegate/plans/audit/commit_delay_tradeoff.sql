WITH marked AS (
    SELECT ends_at, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL 10 SECOND, arrival)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 10 SECOND PRECEDING
    ) - INTERVAL 5 SECOND AS mark
    FROM ad_events
), judged AS (
    SELECT *, mark >= ends_at + to_minutes(delay_minutes - 1) AS is_missed
    FROM (VALUES (1), (2), (5), (15), (60)) AS delays (delay_minutes) LEFT JOIN marked ON true
)
SELECT delay_minutes, count(ends_at) AS n_messages, count(*) FILTER (is_missed) AS n_missed,
       n_missed / nullif(n_messages, 0) AS missed_share,
       count(DISTINCT ends_at) FILTER (is_missed) AS n_partitions_hit
FROM judged
GROUP BY delay_minutes

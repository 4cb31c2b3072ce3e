WITH staged AS (SELECT *, arrival < TIMESTAMP '2024-10-28 00:00:00' AS is_early FROM ad_events)
SELECT logday, h, m,
    count(*) FILTER (
        is_early AND ends_at <= (SELECT max(event_time) FROM staged WHERE is_early)
            - INTERVAL 5 SECOND
    ) AS rows_after_stop,
    count(*) FILTER (is_closed) AS rows_at_end
FROM staged
GROUP BY logday, h, m

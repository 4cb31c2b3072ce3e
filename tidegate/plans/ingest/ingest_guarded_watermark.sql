WITH judged AS (
    SELECT *, event_time <= arrival + INTERVAL 60 SECOND AS is_stored FROM device_events
)
SELECT logday, h, count(*) FILTER (is_stored) AS n_stored,
    count(*) FILTER (NOT is_stored) AS n_quarantined,
    bool_or(
        is_stored
        AND ends_at <= (SELECT max(event_time) FROM judged WHERE is_stored) - INTERVAL 5 SECOND
    ) AS is_committed
FROM judged
GROUP BY logday, h

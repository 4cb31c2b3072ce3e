WITH staged AS (
    SELECT *, epoch_us(arrival) <= (
        SELECT (min(epoch_us(arrived_at)) + max(epoch_us(arrived_at))) // 2 FROM device_topic
    ) AS is_early
    FROM device_events
), counted AS (
    SELECT logday, h, count(*) AS rows_after, count(*) FILTER (
        is_early AND ends_at <= (SELECT max(event_time) FROM staged WHERE is_early)
            - INTERVAL 5 SECOND
    ) AS rows_before
    FROM staged
    WHERE is_closed
    GROUP BY logday, h
)
SELECT logday, h, rows_before, rows_before AS rows_in_old_read, rows_after,
       rows_before BETWEEN 1 AND rows_after - 1 AS was_republished
FROM counted

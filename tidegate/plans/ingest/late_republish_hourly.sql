WITH staged AS (SELECT *, arrival < TIMESTAMP '2024-10-27 00:00:00' AS is_early FROM device_events)
SELECT *, CASE
    WHEN rows_final = 0 THEN 'open'
    WHEN rows_first = 0 THEN 'new'
    WHEN rows_final > rows_first THEN 'republished'
    ELSE 'untouched'
END AS outcome
FROM (
    SELECT logday, h,
        count(*) FILTER (
            is_early
            AND ends_at <= (SELECT max(event_time) FROM staged WHERE is_early) - INTERVAL 5 SECOND
        ) AS rows_first,
        count(*) FILTER (is_closed) AS rows_final
    FROM staged
    GROUP BY logday, h
)

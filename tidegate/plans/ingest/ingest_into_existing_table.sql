SELECT logday, h, count(*) FILTER (is_old) AS rows_before, count(*) AS rows_after
FROM (
    SELECT logday, h, true AS is_old FROM device_history
    UNION ALL
    SELECT logday, h, false FROM device_events WHERE is_closed
)
GROUP BY ALL

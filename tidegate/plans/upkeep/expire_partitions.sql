SELECT logday, h, action, count(*) AS rows_before,
    count(*) FILTER (action <> 'dropped') AS rows_after
FROM (
    SELECT *, CASE
        WHEN starts_at IS NULL THEN 'review'
        WHEN starts_at + INTERVAL 1 HOUR <= TIMESTAMP '2024-10-20 12:00:00' THEN 'dropped'
        ELSE 'kept'
    END AS action
    FROM device_history
)
GROUP BY ALL

WITH both_sides AS (
    SELECT *, coalesce(date_trunc('hour', starts_at) = TIMESTAMP '2024-10-27 22:00:00', false)
        AS is_replaced
    FROM (
        SELECT logday, h, m, starts_at, true AS is_old FROM ad_history
        UNION ALL
        SELECT logday, h, m, event_time, false FROM ad_events
    )
)
SELECT logday, h, m, count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (is_old <> is_replaced) AS rows_after, is_replaced
FROM both_sides
WHERE is_old OR is_replaced
GROUP BY ALL

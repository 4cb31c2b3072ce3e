SELECT deviceId, count(*) AS n_messages, min(skew) AS min_skew_ms,
    list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew_ms, max(skew) AS max_skew_ms,
    CASE WHEN median_skew_ms > 5000 THEN 'ahead' WHEN median_skew_ms < -5000 THEN 'behind' ELSE 'ok'
    END AS verdict
FROM (SELECT deviceId, ctime - epoch_us(arrival) // 1000 AS skew FROM device_events)
WHERE deviceId IS NOT NULL
GROUP BY deviceId

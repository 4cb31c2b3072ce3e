SELECT layout, bucket, count(*) AS n_rows, count(DISTINCT deviceId) AS n_devices
FROM (
    SELECT 'hour' AS layout, logday || ' ' || h AS bucket, deviceId FROM device_events
    UNION ALL
    SELECT 'name', name, deviceId FROM device_messages WHERE NOT is_bad AND name IS NOT NULL
)
GROUP BY ALL

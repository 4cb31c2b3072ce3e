SELECT layout, logday, h, name, count(*) AS rows_before,
    count(*) FILTER (listed IS NULL) AS rows_after,
    count(DISTINCT deviceId) FILTER (listed IS NULL) AS devices_after
FROM (
    SELECT 'hour' AS layout, logday, h, NULL AS name, deviceId FROM device_history
    UNION ALL
    SELECT 'name', NULL, NULL, name, deviceId FROM named_records
)
LEFT JOIN (
    SELECT DISTINCT deviceId AS listed FROM device_messages WHERE NOT is_bad AND name = 'power_off'
) ON deviceId = listed
GROUP BY ALL

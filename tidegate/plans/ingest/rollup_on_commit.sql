SELECT logday, name, count(*) AS n_rows, count(DISTINCT deviceId) AS n_devices,
       count(DISTINCT h) AS n_hours
FROM device_events
WHERE is_closed
GROUP BY ALL

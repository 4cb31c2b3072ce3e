SELECT logday, h, count(*) AS n_rows, count(DISTINCT deviceId) AS n_devices,
       min(ctime) AS min_ctime, max(ctime) AS max_ctime
FROM device_events
WHERE is_closed
GROUP BY ALL

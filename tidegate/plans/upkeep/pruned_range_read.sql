SELECT deviceId, name, ctime, logday, h
FROM device_history
WHERE starts_at >= TIMESTAMP '2024-10-20 22:00:00' AND starts_at < TIMESTAMP '2024-10-21 02:00:00'

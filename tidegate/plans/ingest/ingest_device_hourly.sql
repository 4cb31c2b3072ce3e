SELECT deviceId, name, ctime, logday, h
FROM device_events
WHERE is_closed

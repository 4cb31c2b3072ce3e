SELECT DISTINCT ON (deviceId) deviceId, name, ctime, strftime(event_time, '%Y-%m-%d') AS logday
FROM (
    SELECT deviceId, name, ctime, event_time FROM device_history
    UNION ALL
    SELECT deviceId, name, ctime, event_time FROM device_events
)
WHERE deviceId IS NOT NULL AND event_time IS NOT NULL
ORDER BY deviceId, ctime DESC, name DESC NULLS LAST

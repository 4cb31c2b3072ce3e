SELECT topic_partition, topic_offset, deviceId, name, ctime, event_time
FROM device_messages
WHERE NOT is_bad

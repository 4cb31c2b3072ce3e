-- The stored device rows, with their event time and the start of their partition if it is valid.
SELECT device_id AS deviceId, event_name AS name, ctime,
    nullif(logday, '') AS logday, nullif(h, '') AS h,
    make_timestamp(CASE WHEN ctime // 1000 BETWEEN -62135596800 AND 253402300799
                        THEN ctime // 1000 END * 1000000) AS event_time,
    CASE WHEN strftime(parsed, '%Y-%m-%d %H') = spelled AND year(parsed) >= 1
         THEN parsed END AS starts_at
FROM (
    SELECT *, logday || ' ' || h AS spelled, try_strptime(spelled, '%Y-%m-%d %H') AS parsed
    FROM device_log
)

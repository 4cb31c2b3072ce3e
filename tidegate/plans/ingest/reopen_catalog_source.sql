SELECT logday, h, m, count(*) AS n_rows, count(DISTINCT uuid) AS n_uuids,
       min("timestamp") AS min_timestamp_ms, max("timestamp") AS max_timestamp_ms
FROM ad_events
WHERE is_closed
GROUP BY ALL

SELECT logday, h, ends_at - INTERVAL 1 HOUR AS partition_time, count(*) AS n_rows,
       max(event_time) AS max_event_time, if(is_closed, 'watermark', 'drain') AS committed_by
FROM device_events
GROUP BY ALL

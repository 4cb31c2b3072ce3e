SELECT uuid, ad_type, coalesce(members['placement'] ->> '$', 'unknown') AS placement,
       epoch_us(arrival) // 1000 - "timestamp" AS lag_ms, logday, h
FROM ad_events
WHERE date_trunc('hour', event_time) + INTERVAL 1 HOUR
      <= (SELECT max(event_time) FROM ad_events) - INTERVAL 5 SECOND

-- The timed device messages, with their partition and whether the final watermark closes it.
SELECT *, strftime(event_time, '%Y-%m-%d') AS logday, strftime(event_time, '%H') AS h,
    date_trunc('hour', event_time) + INTERVAL 1 HOUR AS ends_at,
    ends_at <= max(event_time) OVER () - INTERVAL 5 SECOND AS is_closed
FROM device_messages
WHERE event_time IS NOT NULL

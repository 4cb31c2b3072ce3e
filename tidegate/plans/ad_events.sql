-- The timed ad messages, with their partition and whether the final watermark closes it.
SELECT *, strftime(event_time, '%Y-%m-%d') AS logday, strftime(event_time, '%H') AS h,
    strftime(event_time, '%M') AS m,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS ends_at,
    ends_at <= max(event_time) OVER () - INTERVAL 5 SECOND AS is_closed
FROM ad_messages
WHERE problem IS NULL

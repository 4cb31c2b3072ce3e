SELECT logday, h, m, strftime(event_time, '%Y-%m-%d') AS new_logday,
       strftime(event_time, '%H') AS new_h, strftime(event_time, '%M') AS new_m, count(*) AS n_rows
FROM ad_history
WHERE (starts_at = date_trunc('minute', event_time)) IS NOT TRUE
GROUP BY ALL

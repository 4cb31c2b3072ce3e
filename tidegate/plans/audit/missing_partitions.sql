WITH missing AS (
    SELECT unnest(range(min(heard), max(heard), INTERVAL 1 MINUTE)) AS minute_start
    FROM (SELECT date_trunc('minute', arrival) AS heard FROM ad_messages)
    EXCEPT
    SELECT date_trunc('minute', event_time) FROM ad_events
)
SELECT min(minute_start) AS gap_start, max(minute_start) + INTERVAL 1 MINUTE AS gap_end,
       count(*) AS n_minutes
FROM (
    SELECT *, minute_start - to_minutes(row_number() OVER (ORDER BY minute_start)) AS run
    FROM missing
)
GROUP BY run

-- An hour closes with the last second, near its events, at which the local clock shows it.
WITH hours AS (
    SELECT date_trunc('hour', timezone('Europe/Berlin', timezone('UTC', event_time))) AS local_hour,
           count(*) AS n_rows, min(event_time) AS first_event, max(event_time) AS last_event
    FROM device_events
    GROUP BY ALL
), seconds AS (
    SELECT *, unnest(range(last_event, last_event + INTERVAL 3 HOUR, INTERVAL 1 SECOND)) AS moment
    FROM hours
)
SELECT strftime(local_hour, '%Y-%m-%d') AS logday, strftime(local_hour, '%H') AS h,
       n_rows, first_event, last_event, max(moment) + INTERVAL 1 SECOND AS closes_at,
       closes_at <= (SELECT max(last_event) FROM hours) - INTERVAL 5 SECOND AS is_committed
FROM seconds
WHERE date_trunc('hour', timezone('Europe/Berlin', timezone('UTC', moment))) = local_hour
GROUP BY local_hour, n_rows, first_event, last_event

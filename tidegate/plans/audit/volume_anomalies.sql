WITH span AS (
    SELECT date_trunc('hour', min(arrival)) AS first_hour,
           date_trunc('hour', max(arrival)) AS last_hour,
           date_trunc('day', min(arrival))::TIMESTAMP AS first_day
    FROM device_messages
), earlier AS (
    SELECT hour_start, count(event_time) AS n
    FROM (SELECT unnest(range(first_day - INTERVAL 7 DAY, first_day, INTERVAL 1 HOUR)) AS hour_start
          FROM span)
    LEFT JOIN device_history ON date_trunc('hour', event_time) = hour_start
    GROUP BY hour_start
), counted AS (
    SELECT hour_start, count(event_time) AS n_rows
    FROM (SELECT unnest(range(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour_start FROM span)
    LEFT JOIN device_events ON date_trunc('hour', event_time) = hour_start
    GROUP BY hour_start
)
SELECT counted.hour_start, n_rows, quantile_disc(n, 0.5) AS usual_rows,
    CASE WHEN n_rows < usual_rows / 2 THEN 'low'
         WHEN n_rows > usual_rows * 2 THEN 'high'
         ELSE 'normal'
    END AS verdict
FROM counted JOIN earlier ON hour(earlier.hour_start) = hour(counted.hour_start)
GROUP BY counted.hour_start, n_rows

-- Holds for a topic that is read in one batch.
WITH inputs AS (
    SELECT max(event_time) AS newest, date_trunc('second', max(arrival)) AS last_arrival
    FROM device_events
    GROUP BY topic_partition
), active AS (
    SELECT min(newest) - INTERVAL 5 SECOND AS watermark
    FROM inputs
    WHERE last_arrival > (SELECT max(last_arrival) FROM inputs) - INTERVAL 6 HOUR
)
SELECT logday, h, count(*) AS n_rows, ends_at <= (SELECT watermark FROM active) AS is_committed
FROM device_events
GROUP BY logday, h, ends_at

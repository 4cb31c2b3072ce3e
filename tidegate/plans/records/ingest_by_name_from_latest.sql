SELECT name, count(*) FILTER (arrival < TIMESTAMP '2024-10-27 21:00:00') AS rows_after_stop,
       count(*) AS rows_at_end
FROM named_records
WHERE arrival >= TIMESTAMP '2024-10-27 18:00:00'
GROUP BY name

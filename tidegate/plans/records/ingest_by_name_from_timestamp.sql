SELECT name, count(*) AS n_rows, count(DISTINCT deviceId) AS n_devices
FROM named_records
WHERE arrival >= TIMESTAMP '2024-10-27 12:00:00'
GROUP BY name

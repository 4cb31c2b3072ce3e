SELECT name, count(*) AS n_rows, count(DISTINCT deviceId) AS n_devices
FROM (
    SELECT if(members IS NULL, 'error', members['deviceId'] ->> '$') AS deviceId,
           if(members IS NULL, 'error', members['name'] ->> '$') AS name
    FROM line_objects
)
WHERE name IS NOT NULL
GROUP BY name
